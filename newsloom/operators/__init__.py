"""DataFrame transformations that implement the job logic, independent of input locations."""
