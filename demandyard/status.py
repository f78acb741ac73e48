"""Status values for job steps and quality gates."""

RUNNING = "Running"
SUCCESS = "Success"
WARNING = "Warning"
FAILED = "Failed"

# Terminal statuses in order of increasing severity.
OUTCOMES = (SUCCESS, WARNING, FAILED)
