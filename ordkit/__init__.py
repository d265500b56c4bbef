"""ordkit: ordered sequences and matrices on Spark DataFrames."""
