"""Column expressions for loads, times, names and the nested stop lists of trips."""
