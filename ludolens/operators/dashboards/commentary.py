"""Generate commentary on dashboard metrics using a caller-supplied language model."""

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, column, alias_columns, fill_null
from ludolens.functions.numbers import pearson_correlation
from ludolens.functions.ratings import filled_rating
from ludolens.operators.core.ranking import collect_by_rank
from ludolens.operators.core.reshape import union_all
from ludolens.operators.dashboards import overview
from ludolens.operators.market import findings, success

# Takes a prompt and returns the generated text. It runs on executors, so it must be picklable.
LanguageModel = Callable[[str], str]

# Prompt instructions for each topic.
TOPIC_INSTRUCTIONS = {
    "market": "Say what stands out about this market and what that means for someone investing in it.",
    "genre": "Compare how contested these genres are and say where a newcomer has the best opening.",
    "price": "Recommend a price category for a new game and name the main risk of that choice.",
    "strategy": "Turn these patterns into a launch plan that a small studio could follow.",
}


def _format_metric(value: ColumnOrName, decimals: int = 0) -> Column:
    return fill_null(F.format_number(value, decimals), "unknown")


def _concat_ranked_lines(df: DataFrame, line: Column) -> DataFrame:
    """Concatenate the lines of a small DataFrame into a single ``listing`` value, ordered by ``place``."""
    listing = F.array_join(collect_by_rank(line), "; ")
    return df.agg(fill_null(F.nullif(listing, F.lit("")), "none").alias("listing"))


def _market_facts(df: DataFrame) -> DataFrame:
    facts = F.format_string(
        "There are %s indie games, of which %s%% are free and %s%% have reviews. "
        "The mean price of a paid game is ¥%s. The leading genres are: %s.",
        _format_metric("total_games"),
        _format_metric("free_ratio", 1),
        _format_metric("reviewed_ratio", 1),
        _format_metric("avg_price_jpy"),
        F.array_join(F.slice("top_genres", 1, 3), ", "),
    )
    return overview.market_headlines(df).select(facts.alias("facts"))


def _genre_facts(df: DataFrame) -> DataFrame:
    top_genres_df = overview.genre_stats(df, k=5).where(F.col("price_filter") == "all")
    metrics = (
        _format_metric("games"),
        _format_metric("avg_price", 2),
        _format_metric(column("rating") * 100, 1),
    )
    line = F.format_string(
        "%s (%s games, mean price $%s, %s%% positive)", "primary_genre", *metrics
    )
    return _concat_ranked_lines(top_genres_df, line).select(
        F.format_string("The largest genres are: %s.", "listing").alias("facts")
    )


def _price_facts(df: DataFrame) -> DataFrame:
    categories_df = overview.price_categories(df).withColumnRenamed(
        "category_order", "place"
    )
    correlation = df.agg(
        _format_metric(pearson_correlation("price_usd", filled_rating()), 2)
    ).scalar()
    facts = F.format_string(
        "Games by price: %s. The correlation of price and rating is %s.",
        "listing",
        correlation,
    )
    line = F.format_string("%s %s%%", "price_category", _format_metric("share", 1))
    return _concat_ranked_lines(categories_df, line).select(facts.alias("facts"))


def _strategy_facts(games: DataFrame) -> DataFrame:
    recommendations_df = findings.success_recommendations(
        prices=success.price_tier_success(games),
        genres=success.genre_success_patterns(games),
        platforms=success.platform_strategy_success(games),
    )
    factor = F.replace("factor", F.lit("_"), F.lit(" "))
    line = F.format_string(
        "%s %s (%s%% of %s)",
        factor,
        "choice",
        _format_metric("success_rate", 1),
        _format_metric("total_games"),
    )
    listing_df = _concat_ranked_lines(
        recommendations_df.withColumn("place", F.col("factor")), line
    )
    return listing_df.select(
        F.format_string("Indie games succeed most often with: %s.", "listing").alias(
            "facts"
        )
    )


def build_insight_prompts(games: DataFrame, language: str) -> DataFrame:
    """Return one row per ``topic`` with a text summary of catalogue-wide metrics (``facts``) and its ``prompt``."""
    dashboard_df = overview.dashboard_rows(games)
    facts_by_topic = {
        "market": _market_facts(dashboard_df),
        "genre": _genre_facts(dashboard_df),
        "price": _price_facts(dashboard_df),
        "strategy": _strategy_facts(games),
    }

    def build_prompt(topic: str) -> Column:
        instructions = f"{TOPIC_INSTRUCTIONS[topic]} Write one paragraph in {language}, and use no figures but these."
        return F.concat_ws(
            "\n\n",
            F.lit("You advise makers of indie games."),
            "facts",
            F.lit(instructions),
        )

    return union_all(
        facts_df.select(
            F.lit(topic).alias("topic"), "facts", build_prompt(topic).alias("prompt")
        )
        for topic, facts_df in facts_by_topic.items()
    )


def with_commentary(
    prompts: DataFrame,
    model: LanguageModel | None,
    max_attempts: int = 3,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Add the generated ``text``, its ``author`` and the model's last ``error`` to each prompt.

    If no model is given or every attempt fails, the text falls back to ``facts`` and the author is "template".
    """

    def generate_with_retry(prompt: str) -> tuple[str | None, str | None]:
        last_error = None
        for attempt in range(max_attempts):
            time.sleep(backoff_seconds * attempt)
            try:
                return model(prompt).strip(), None
            except Exception as exc:
                last_error = f"{type(exc).__name__}: {exc}"
        return None, last_error

    def generate_responses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = [generate_with_retry(prompt) for prompt in batch["prompt"]]
            yield batch.assign(
                answer=[text for text, _ in responses],
                error=[error for _, error in responses],
            )

    responses_df = prompts.withColumns(
        dict.fromkeys(("answer", "error"), F.lit(None).cast("string"))
    )
    if model is not None:
        responses_df = prompts.mapInPandas(generate_responses, responses_df.schema)
    author = F.when(F.col("answer").isNull(), "template").otherwise("model")
    return responses_df.select(
        *prompts.columns,
        *alias_columns(text=F.coalesce("answer", "facts"), author=author),
        "error",
    )
