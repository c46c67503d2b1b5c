"""Identify counties with too few long-term-care providers for their older population."""

from caregap.jobs.runner import Run
from caregap.plans.study import Study
from caregap.session import build_session
from caregap.settings import Settings
from caregap.sources.inputs import Inputs

__all__ = ["Inputs", "Run", "Settings", "Study", "build_session"]
