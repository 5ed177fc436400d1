"""Table-level operators that the datasets and reports are composed of."""
