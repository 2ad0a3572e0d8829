"""DataFrame-to-DataFrame building blocks of the mining jobs and reports."""
