"""Exact analyses of validated prices, for inspectors, station chains and supply analysts."""
