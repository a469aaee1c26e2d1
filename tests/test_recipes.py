"""The language models in these tests are stubs; no network requests are made."""

import io
import json
import uuid
from dataclasses import replace
from unittest import mock

import pytest

from quotemill.operators.baskets import summarise_basket
from quotemill.operators.budgets import parse_budget_requests
from quotemill.plans.recipes import (
    MODEL_SETTING,
    RecipeModel,
    get_session_model,
    suggest_recipes,
)
from quotemill.queries import requests as request_queries
from quotemill.sources import chat
from tests.support import assert_rows, configured, quote, make_request


@pytest.fixture
def master(quotes):
    return quotes(
        quote("Onion", average=60.0),
        quote("Garlic", average=99.5),
        quote("Tofu", average=1.0),
    )


@pytest.fixture
def requests(table):
    budgets = ["50", "100", "100", "160", "plenty", "49", None]
    return table(
        "dashboard_requests",
        [make_request(n, budget=budget) for n, budget in enumerate(budgets)] * 2,
    )


def test_invalid_budgets_are_counted_once_per_request(requests, caplog):
    assert parse_budget_requests(requests).count() == 4
    assert "2 recipe requests have no valid budget" in caplog.text


def test_prompts_include_full_basket_and_are_sent_once(master, requests, tmp_path):
    def complete(prompt: str) -> str:
        (tmp_path / uuid.uuid4().hex).touch()
        return (
            "Garlic soup" if "produce: Garlic, Onion." in prompt else "Something else"
        )

    recipes = suggest_recipes(master, requests, RecipeModel(complete))
    for _ in range(2):
        assert_rows(
            recipes.select("request_id", "recipe", "source"),
            [(n, "Garlic soup", "model") for n in range(4)],
        )
    assert len(list(tmp_path.iterdir())) == 3


def test_failed_model_calls_are_retried_before_falling_back(master, requests, tmp_path):
    def complete(prompt: str) -> str:
        if "160" in prompt and (tmp_path / "tried").exists():
            return "Garlic soup"
        if "160" in prompt:
            (tmp_path / "tried").touch()
        raise TimeoutError

    recipes = (
        suggest_recipes(master, requests, RecipeModel(complete, retry_seconds=0))
        .orderBy("request_id")
        .collect()
    )
    assert [row.source for row in recipes] == [
        "fallback",
        "fallback",
        "fallback",
        "model",
    ]
    assert (
        "For 50 rupees" in recipes[0].recipe and "Garlic, Onion." in recipes[0].recipe
    )


def test_basket_summary_over_size_limit_is_rejected(master):
    with pytest.raises(ValueError, match="narrower keywords"):
        summarise_basket(master, max_bytes=50)


def test_model_is_resolved_from_session_config(spark, awkward_dir):
    fallback_rows = request_queries.recipe_suggestions(spark, awkward_dir).collect()
    assert {row.source for row in fallback_rows} == {"fallback"} and all(
        row.recipe for row in fallback_rows
    )
    with configured(spark, {MODEL_SETTING: "builtins:str.upper"}):
        recipes = request_queries.recipe_suggestions(spark, awkward_dir)
    assert_rows(
        recipes.select("request_id", "recipe"),
        [(row.request_id, row.prompt.upper()) for row in fallback_rows],
    )


@pytest.mark.parametrize(
    "failures, expected", [(0, "Dal bhat"), (2, "Dal bhat"), (3, None)]
)
def test_chat_client_uses_session_config(spark, failures, expected):
    # The endpoint, API key and model response are dummy values.
    conf = {
        "endpoint": "https://chat.example/v1",
        "secretKey": "not-a-secret",
        "temperature": "0",
        "maxTokens": "99",
    }
    with configured(
        spark, {chat.SETTINGS_PREFIX + key: value for key, value in conf.items()}
    ):
        model = replace(get_session_model(spark), retry_seconds=0)
    response = io.BytesIO(
        json.dumps({"choices": [{"message": {"content": "Dal bhat"}}]}).encode()
    )
    with mock.patch.object(
        chat.request, "urlopen", side_effect=[*[TimeoutError] * failures, response]
    ) as mock_urlopen:
        assert model.answer("Lunch?") == expected
    (http_request,) = mock_urlopen.call_args.args
    assert (http_request.full_url, http_request.get_header("Authorization")) == (
        conf["endpoint"],
        "Bearer not-a-secret",
    )
    messages = [{"role": "user", "content": "Lunch?"}]
    assert json.loads(http_request.data) == {
        "messages": messages,
        "temperature": 0,
        "max_tokens": 99,
    }
    assert "not-a-secret" not in repr(model)
