"""Column expressions shared by the operators: keys, time buckets, exact decimal
arithmetic, statistics aggregates and JSON codecs."""
