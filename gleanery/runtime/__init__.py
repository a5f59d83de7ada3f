"""Runtime utilities shared by all jobs: scratch space, file access and concurrency."""
