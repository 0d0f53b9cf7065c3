"""Pluggable text generation services for scoring tickets and writing follow-up emails."""

from deskloom.services.base import ModelSettings, TextService
from deskloom.services.hosted import (
    DryRunService,
    HostedService,
    RateLimited,
    RequestFailed,
)
from deskloom.services.http_client import HttpClient
from deskloom.services.recorded import RecordedService

__all__ = [
    "DryRunService",
    "HostedService",
    "HttpClient",
    "ModelSettings",
    "RateLimited",
    "RecordedService",
    "RequestFailed",
    "TextService",
]
