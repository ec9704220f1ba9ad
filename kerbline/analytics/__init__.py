"""Reports, estimates and models over shifts, logs and cleaned trips."""
