"""DataFrame operators, independent of where a job's input and output are stored."""
