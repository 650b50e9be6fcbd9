"""Generic DataFrame operators, independent of the shipping domain."""
