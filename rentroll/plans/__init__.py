"""Compositions of operators: the portfolio wiring, named jobs, the warehouse build."""
