"""Column expressions that the operators share; see :mod:`staylens.functions.expressions`."""
