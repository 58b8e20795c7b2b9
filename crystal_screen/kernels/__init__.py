"""NumPy kernels that run on executors, for computations that Spark SQL cannot express."""
