"""An HTTP client for hosted models with a JSON API."""

import json
import os
import urllib.error
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException

from deskloom.services.base import ModelSettings
from deskloom.services.hosted import RateLimited, RequestFailed

API_STYLES = ("messages", "chat")
# Not retryable: an invalid API key, URL or model would fail every other request too.
_FATAL_STATUS_CODES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.NOT_FOUND,
)


@dataclass(frozen=True)
class HttpClient:
    """Posts a single prompt to `url` using one of two common API styles.

    The `messages` style sends the instructions in a `system` field and the API key as `x-api-key`,
    and expects a list of content blocks. The `chat` style uses a system message and a bearer token,
    and expects a list of choices. The API key is read from the executor's environment, so it never
    appears in query plans or logs.
    """

    url: str
    style: str = "messages"
    key_variable: str = "DESKLOOM_API_KEY"
    headers: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 120

    def __post_init__(self):
        if self.style not in API_STYLES:
            raise ValueError(f"style must be one of {API_STYLES}")

    def __call__(self, instructions: str, prompt: str, settings: ModelSettings) -> str:
        request = self._request(instructions, prompt, settings)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return self._reply_text(json.load(response))
        except urllib.error.HTTPError as error:
            if error.code in _FATAL_STATUS_CODES:
                raise PermissionError(f"{self.url} answered {error.code}") from error
            is_rate_limited = error.code == HTTPStatus.TOO_MANY_REQUESTS
            raise (RateLimited if is_rate_limited else RequestFailed)(
                f"status {error.code}"
            ) from error
        except (OSError, HTTPException, ValueError, LookupError, TypeError) as error:
            raise RequestFailed(type(error).__name__) from error

    def _request(
        self, instructions: str, prompt: str, settings: ModelSettings
    ) -> urllib.request.Request:
        api_key = os.environ.get(self.key_variable, "").strip()
        if not api_key:
            raise PermissionError(f"{self.key_variable} is not set on this executor")
        if not settings.model:
            raise ValueError("a hosted service needs the name of a model")

        body = {"model": settings.model, "max_tokens": settings.max_tokens}
        user_message = {"role": "user", "content": prompt}
        if self.style == "messages":
            body |= {"system": instructions, "messages": [user_message]}
            auth_header = ("x-api-key", api_key)
        else:
            body |= {
                "messages": [{"role": "system", "content": instructions}, user_message]
            }
            auth_header = ("Authorization", f"Bearer {api_key}")
        headers = {"Content-Type": "application/json", **self.headers}
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        request.add_unredirected_header(*auth_header)
        return request

    def _reply_text(self, response: dict) -> str:
        if self.style == "messages":
            return "".join(
                block["text"]
                for block in response["content"]
                if block["type"] == "text"
            )
        return response["choices"][0]["message"]["content"]
