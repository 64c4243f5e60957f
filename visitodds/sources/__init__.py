"""I/O for reading input data and for saving and loading job outputs and state."""
