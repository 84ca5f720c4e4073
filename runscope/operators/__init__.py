"""DataFrame -> DataFrame operators: runs, cleaning, utilisation, intervals,
status, liveness and hand-off.  None of them collects data to the driver."""
