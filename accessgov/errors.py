"""Exceptions that abort a job."""


class GovernanceError(Exception):
    """Base class for errors that the user can fix."""


class SourceError(GovernanceError):
    """A source is unreadable or lacks a required column."""


class PolicyError(GovernanceError):
    """A policy rule is incomplete or malformed."""


class OutputError(GovernanceError):
    """Writing an output would overwrite files that are not from a previous output."""


class IncompleteRunError(GovernanceError):
    """An output directory does not contain the reports of exactly one completed run."""
