"""Generate a recipe for each budget request using a configurable hosted language model."""

import logging
import pkgutil
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, format_string, isnull, lit, pandas_udf, when

from quotemill.operators.baskets import summarise_basket
from quotemill.operators.budgets import parse_budget_requests
from quotemill.operators.joins import prepare_lookup
from quotemill.schema import COMMON_PRODUCE
from quotemill.sources.chat import get_session_client

log = logging.getLogger(__name__)

MODEL_SETTING = "spark.quotemill.recipeModel"

PROMPT = (
    "A home cook in Nepal can spend %d rupees. The market offers this produce: %s. "
    "Propose one everyday Nepali dish that is made from some of it and stays within the budget. Give its name, "
    "the ingredients with rough prices, short cooking steps and the total cost."
)
FALLBACK_RECIPE = (
    "Market tarkari. For %d rupees, buy small amounts of three or four of these: %s. Fry spices in oil, "
    "add the chopped produce, firmest first, simmer with salt and a little water, and serve with rice."
)


@dataclass(frozen=True)
class RecipeModel:
    """Language model client with retries. `complete` maps a prompt to text and is called on the executors."""

    complete: Callable[[str], str]
    concurrent_calls: int = 8
    attempts: int = 3
    retry_seconds: float = 1.0

    def answer(self, prompt: str) -> str | None:
        """Return the completion, or None if it is empty or all attempts fail. Retries use exponential backoff."""
        for attempt in range(self.attempts):
            time.sleep(self.retry_seconds * (2**attempt - 1))
            try:
                return self.complete(prompt) or None
            except Exception:
                log.warning(
                    "The recipe model failed on attempt %d", attempt + 1, exc_info=True
                )
        return None


def get_session_model(spark: SparkSession) -> RecipeModel | None:
    """Build a model from `spark.quotemill.recipeModel` ('module:function') or else the session's chat endpoint."""
    function_path = spark.conf.get(MODEL_SETTING, None)
    complete = (
        pkgutil.resolve_name(function_path)
        if function_path
        else get_session_client(spark)
    )
    return complete and RecipeModel(complete)


def suggest_recipes(
    master: DataFrame,
    requests: DataFrame,
    model: RecipeModel | None,
    keywords: Iterable[str] = COMMON_PRODUCE,
) -> DataFrame:
    """Return the `prompt`, `recipe` and `source` for each request with a valid budget.

    The prompt lists the whole basket, so it varies only by budget. Each distinct prompt is sent once and the
    completions are materialized, so reading the result triggers no further calls. `source` is 'model', or
    'fallback' when a fixed recipe is used because the model is missing or fails.
    """
    basket = lit(
        summarise_basket(master, keywords).first().commodities
        or "whatever is in season"
    )
    budgets = parse_budget_requests(requests)
    prompt = format_string(PROMPT, "budget", basket)
    if model is None:
        log.warning("No recipe model is set, so every request gets the fallback recipe")
        with_completions = budgets.withColumn("answer", lit(None))
    else:
        with_completions = budgets.join(
            prepare_lookup(_generate_completions(budgets, prompt, model)), "budget"
        )
    return with_completions.select(
        "request_id",
        "budget",
        prompt.alias("prompt"),
        coalesce("answer", format_string(FALLBACK_RECIPE, "budget", basket)).alias(
            "recipe"
        ),
        when(isnull("answer"), "fallback").otherwise("model").alias("source"),
    )


def _generate_completions(
    budgets: DataFrame, prompt: Column, model: RecipeModel
) -> DataFrame:
    @pandas_udf("string")
    def call_model(prompts: pd.Series) -> pd.Series:
        return prompts.map(model.answer)

    distinct_budgets = (
        budgets.select("budget")
        .distinct()
        .repartition(model.concurrent_calls, "budget")
    )
    return distinct_budgets.withColumn(
        "answer", call_model.asNondeterministic()(prompt)
    )
