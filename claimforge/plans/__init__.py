"""Multi-step runs: compositions of operators that write their outputs."""
