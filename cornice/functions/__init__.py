"""Column-expression building blocks: text cleaning, missing values, times, angles, projections."""
