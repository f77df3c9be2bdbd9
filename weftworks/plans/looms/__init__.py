"""Loom planning: allocate programs to each loom's free hours and compute the woven area."""
