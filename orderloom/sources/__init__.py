"""I/O for input tables, committed outputs, landing files and the ERP."""
