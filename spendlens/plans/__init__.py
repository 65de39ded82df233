"""Jobs: the operators wired into runnable plans over a folder of input tables."""
