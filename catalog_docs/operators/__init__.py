"""DataFrame-to-DataFrame building blocks of the resource detail table."""
