"""Build a text service from the session's `spark.deskloom.service.*` configuration."""

import json
import logging

from pyspark.sql import SparkSession

from deskloom.services.base import TextService
from deskloom.services.hosted import DryRunService, HostedService
from deskloom.services.http_client import HttpClient

log = logging.getLogger(__name__)

PREFIX = "spark.deskloom.service"


def configured_model(spark: SparkSession) -> str | None:
    """Return the model name from the session configuration, or None if unset."""
    return spark.conf.get(f"{PREFIX}.model", None)


def configured_service(spark: SparkSession) -> TextService:
    """Return the hosted service or, if `url` is unset, a dry run that marks every row NOT_SENT."""

    def get_setting(name: str, default: object) -> str:
        return spark.conf.get(f"{PREFIX}.{name}", str(default))

    if not get_setting("url", ""):
        log.warning(
            "%s.url is not set: this is a dry run, and no request is sent", PREFIX
        )
        return DryRunService()
    client = HttpClient(
        url=get_setting("url", ""),
        style=get_setting("style", HttpClient.style),
        key_variable=get_setting("keyVariable", HttpClient.key_variable),
        headers=json.loads(get_setting("headers", "{}")),
    )
    return HostedService(
        client,
        requests_per_minute=float(
            get_setting("requestsPerMinute", HostedService.requests_per_minute)
        ),
        tasks=int(get_setting("tasks", HostedService.tasks)),
        threads=int(get_setting("threads", HostedService.threads)),
    )
