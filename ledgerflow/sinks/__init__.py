"""Writers: tables, keyed versioned tables, JDBC targets and topics."""
