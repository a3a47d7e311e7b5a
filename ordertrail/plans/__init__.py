"""Jobs: compositions of operators that read tables and return or write results."""
