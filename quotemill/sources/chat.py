"""A client for hosted language models that implement the common chat completions API."""

import json
from dataclasses import dataclass, field
from urllib import request

from pyspark.sql import SparkSession

SETTINGS_PREFIX = "spark.quotemill.chat."


@dataclass(frozen=True)
class ChatClient:
    """Posts a prompt to `endpoint` and returns the response text. The `key` is sent as a bearer token."""

    endpoint: str
    model: str | None = None
    key: str | None = field(default=None, repr=False)
    temperature: float = 0.7
    max_tokens: int = 400
    timeout_seconds: float = 60

    def __call__(self, prompt: str) -> str:
        body = {
            "messages": [{"role": "user", "content": prompt}],
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
        }
        if self.model:
            body["model"] = self.model
        http_request = request.Request(
            self.endpoint,
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        if self.key:
            http_request.add_unredirected_header("Authorization", f"Bearer {self.key}")
        with request.urlopen(http_request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def get_session_client(spark: SparkSession) -> ChatClient | None:
    """Return a client for `spark.quotemill.chat.endpoint`, or None if it is unset.

    Also reads `model`, `secretKey`, `temperature` and `maxTokens` under the same prefix.
    """

    def get_setting(name: str, default=None):
        return spark.conf.get(SETTINGS_PREFIX + name, None) or default

    if not get_setting("endpoint"):
        return None
    temperature = float(get_setting("temperature", ChatClient.temperature))
    max_tokens = int(get_setting("maxTokens", ChatClient.max_tokens))
    return ChatClient(
        get_setting("endpoint"),
        get_setting("model"),
        get_setting("secretKey"),
        temperature,
        max_tokens,
    )
