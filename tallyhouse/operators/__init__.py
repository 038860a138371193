"""DataFrame transformations and the batch jobs that apply them to stored tables."""
