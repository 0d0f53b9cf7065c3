"""Tests for the LLM services. No network calls are made; API keys, URLs and responses are fake."""

import io
import json
import time
import urllib.error
import urllib.request
from collections import Counter
from itertools import product

import pytest

from deskloom.services import (
    DryRunService,
    HostedService,
    HttpClient,
    ModelSettings,
    RateLimited,
    RecordedService,
    RequestFailed,
)
from deskloom.services.configured import PREFIX, configured_service
from deskloom.services.hosted import ask_with_retries
from tests.support import assert_same_rows, collect_as_dicts, make_dataframe

NO_BACKOFF_SETTINGS = ModelSettings(model="test-model", backoff_seconds=0)
PROMPT_SCHEMA = "id int, prompt string"
URL = "https://models.example/v1"


def test_recorded_service_matches_hosted_retry_behavior(spark):
    outcome_sequences = list(
        product(["ok", "rate_limited", "api_error", None], repeat=4)
    )
    attempts = Counter()

    def fake_client(instructions, prompt, settings):
        attempts[prompt] += 1
        outcome = outcome_sequences[int(prompt)][attempts[prompt] - 1]
        if outcome != "ok":
            raise RateLimited if outcome == "rate_limited" else RequestFailed
        return f"reply {attempts[prompt]}"

    reply_rows = [
        (key, attempt, outcome, f"reply {attempt}")
        for key, outcomes in enumerate(outcome_sequences)
        for attempt, outcome in enumerate(outcomes, 1)
        if outcome
    ]
    replies_df = make_dataframe(
        spark, "id int, attempt int, outcome string, reply_text string", reply_rows * 2
    )
    prompts_df = make_dataframe(
        spark, PROMPT_SCHEMA, [(key, str(key)) for key in range(len(outcome_sequences))]
    )
    hosted_df = HostedService(fake_client, requests_per_minute=1e7).ask(
        prompts_df, "id", "", NO_BACKOFF_SETTINGS
    )
    replayed_df = RecordedService(replies_df).ask(
        prompts_df, "id", "", NO_BACKOFF_SETTINGS
    )
    assert_same_rows(
        collect_as_dicts(replayed_df.select(*hosted_df.columns)),
        collect_as_dicts(hosted_df),
    )


def test_null_prompt_is_not_sent():
    assert ask_with_retries(pytest.fail, NO_BACKOFF_SETTINGS, None) == (
        False,
        None,
        0,
        0,
    )


def test_backoff_increases_after_each_failure(monkeypatch):
    def raise_rate_limited(prompt):
        raise RateLimited

    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    assert ask_with_retries(raise_rate_limited, ModelSettings(), "") == (
        False,
        None,
        3,
        3,
    )
    assert delays == [5, 10, 15]


def test_rate_limit_applies_across_tasks(spark):
    service = HostedService(
        lambda *_: str(time.time()), requests_per_minute=1200, tasks=2
    )
    prompts_df = make_dataframe(spark, PROMPT_SCHEMA, [(key, "") for key in range(42)])
    start_times = [
        float(row["reply_text"])
        for row in collect_as_dicts(
            service.ask(prompts_df, "id", "", NO_BACKOFF_SETTINGS)
        )
    ]
    assert max(start_times) - min(start_times) > 1.9


def test_non_retryable_error_fails_job(spark):
    def unauthorized_client(*_):
        raise PermissionError("wrong key")

    replies_df = HostedService(unauthorized_client).ask(
        make_dataframe(spark, PROMPT_SCHEMA, [(1, "")]), "id", "", NO_BACKOFF_SETTINGS
    )
    with pytest.raises(Exception, match="wrong key"):
        replies_df.collect()


@pytest.fixture
def answer_with(monkeypatch):
    monkeypatch.setenv("DESKLOOM_API_KEY", "made-up-key")

    def stub_response(response):
        sent_requests = []

        def fake_urlopen(request, timeout):
            sent_requests.append(request)
            if isinstance(response, int):
                raise urllib.error.HTTPError(URL, response, "", {}, None)
            return io.StringIO(json.dumps(response))

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return sent_requests

    return stub_response


def test_http_client_supports_messages_api_style(answer_with):
    sent_requests = answer_with(
        {"content": [{"type": "other"}, {"type": "text", "text": "{}"}]}
    )
    assert (
        HttpClient(URL, headers={"Api-Version": "1"})(
            "rules", "question", NO_BACKOFF_SETTINGS
        )
        == "{}"
    )
    assert json.loads(sent_requests[0].data) == {
        "model": "test-model",
        "max_tokens": 1024,
        "system": "rules",
        "messages": [{"role": "user", "content": "question"}],
    }
    assert sent_requests[0].get_header("X-api-key") == "made-up-key"
    assert sent_requests[0].get_header("Api-version") == "1"


def test_http_client_supports_chat_api_style(answer_with):
    sent_requests = answer_with({"choices": [{"message": {"content": "{}"}}]})
    assert HttpClient(URL, "chat")("rules", "question", NO_BACKOFF_SETTINGS) == "{}"
    assert [
        message["role"] for message in json.loads(sent_requests[0].data)["messages"]
    ] == ["system", "user"]
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"


@pytest.mark.parametrize(
    ("response", "error"),
    [
        (429, RateLimited),
        (529, RequestFailed),
        ({}, RequestFailed),
        (401, PermissionError),
    ],
)
def test_http_client_maps_failures_to_exception_types(answer_with, response, error):
    answer_with(response)
    with pytest.raises(error) as exc_info:
        HttpClient(URL)("", "", NO_BACKOFF_SETTINGS)
    assert exc_info.type is error


def test_missing_api_key_raises_non_retryable_error(monkeypatch):
    monkeypatch.delenv("DESKLOOM_API_KEY", raising=False)
    with pytest.raises(PermissionError, match="DESKLOOM_API_KEY"):
        HttpClient(URL)("", "", NO_BACKOFF_SETTINGS)


def test_service_is_built_from_session_config(spark):
    session = spark.newSession()
    assert isinstance(configured_service(session), DryRunService)
    for name, value in {"url": URL, "style": "chat", "requestsPerMinute": "50"}.items():
        session.conf.set(f"{PREFIX}.{name}", value)
    assert configured_service(session) == HostedService(HttpClient(URL, "chat"), 50)
