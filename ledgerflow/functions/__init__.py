"""Column -> Column functions shared by batch and streaming jobs."""

from ledgerflow.functions import accounts, cells, dates, ids, json

__all__ = ["accounts", "cells", "dates", "ids", "json"]
