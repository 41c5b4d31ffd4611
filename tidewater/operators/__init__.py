"""DataFrame-to-DataFrame operators: running values, windows, lateness, timers,
sequence patterns, control-stream joins and user-function surfaces."""
