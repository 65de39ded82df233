"""DataFrame operators of the ledger model: cleaning, dimensions, fact, deviation, metrics, checks."""
