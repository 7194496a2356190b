"""The two fraud models, stored as bounded-size NumPy arrays, and the batch computations that executors run on them."""
