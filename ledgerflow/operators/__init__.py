"""DataFrame -> DataFrame operators: normalise, clean, decode, publish, check and report."""
