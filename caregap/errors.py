"""Exceptions that tell an operator what to fix before rerunning a job."""


class InputError(ValueError):
    """Raised when a required table, column or value is missing or invalid."""


class StageError(RuntimeError):
    """Raised when a pipeline stage fails. Outputs of upstream stages remain intact."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"Stage {stage} failed: {cause}")
        self.stage = stage
