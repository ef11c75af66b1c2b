"""Indie classification rules for each report and collector. The boolean flags are never null."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolens.functions.lists import (
    any_contains_keyword,
    join_with_newlines,
    size_or_zero,
    set_equals,
)
from ludolens.functions.logic import (
    ColumnOrName,
    column,
    first_match,
    is_true,
    fill_null,
)
from ludolens.functions.text import contains_keyword

# Major publishers used by the store client and the record validator.
MAJOR_PUBLISHERS = (
    "valve",
    "activision",
    "electronic arts",
    "ubisoft",
    "bethesda",
    "square enix",
    "capcom",
    "bandai namco",
    "sega",
    "take-two",
)
# Major publishers used by the collector.
COLLECTOR_MAJOR_PUBLISHERS = (
    "valve",
    "electronic arts",
    "ea",
    "activision",
    "ubisoft",
    "bethesda",
    "square enix",
    "capcom",
    "bandai namco",
    "sega",
    "take-two",
    "nintendo",
    "sony",
    "microsoft",
    "rockstar",
)
# The collector rejects apps whose titles contain any of these keywords.
EXCLUDED_TITLE_KEYWORDS = ("demo", "dlc", "soundtrack", "trailer")
# Genre and category keywords that indicate an indie game.
COLLECTOR_GENRE_KEYWORDS = ("indie", "independent")
CLIENT_GENRE_KEYWORDS = ("indie", "independent", "casual", "adventure")
CATEGORY_KEYWORDS = ("indie",)


def is_game() -> Column:
    """Check whether the app is a game rather than an add-on, demo, soundtrack or other type."""
    return F.col("type") == "game"


def by_exact_genre() -> Column:
    """Check whether any genre equals ``Indie``. Used by the dashboard, export and import."""
    return is_true(F.array_contains("genres", "Indie"))


def by_either_case() -> Column:
    """Check whether any genre equals ``Indie`` or ``indie``. Used by the status check."""
    return by_exact_genre() | is_true(F.array_contains("genres", "indie"))


def by_substring() -> Column:
    """Check whether any genre contains ``Indie``. Used by the trend and success analyses."""
    return is_true(join_with_newlines("genres").contains("Indie"))


def self_published() -> Column:
    """Check for at most two developers and equal developer and publisher sets. Two empty arrays qualify."""
    return is_true(
        (F.array_size("developers") <= 2) & set_equals("developers", "publishers")
    )


def by_analysis() -> Column:
    """The market analysis' rule: an indie genre, or a self-published game that has a genre list."""
    return by_substring() | (F.col("genres").isNotNull() & self_published())


def by_migration() -> Column:
    """The normalised model's rule: the exact genre, or self-published by someone who is named."""
    return by_exact_genre() | ((size_or_zero("developers") > 0) & self_published())


@dataclass(frozen=True)
class CollectorRules:
    """Ordered rules that determine whether the collector accepts or rejects a fetched app.

    Publishers match as substrings by default, so ``ea`` also rejects "Team". Set ``whole_words`` to avoid this.
    """

    major_publishers: tuple[str, ...] = COLLECTOR_MAJOR_PUBLISHERS
    whole_words: bool = False

    def deciding_rule(self) -> Column:
        """Return the name of the first rule that matches a flattened details response."""
        genre_count = size_or_zero("genres")
        developer_count = size_or_zero("developers")
        return first_match(
            [
                (
                    "incomplete",
                    (fill_null("name", "") == "") | (fill_null("store_appid", 0) == 0),
                ),
                ("no_genres", genre_count == 0),
                ("no_developers", (developer_count == 0) & (genre_count < 3)),
                ("excluded_name", contains_keyword("name", EXCLUDED_TITLE_KEYWORDS)),
                ("not_game", ~is_true(is_game())),
                (
                    "major_publisher",
                    any_contains_keyword(
                        "publishers", self.major_publishers, self.whole_words
                    ),
                ),
                (
                    "indie_genre",
                    any_contains_keyword("genres", COLLECTOR_GENRE_KEYWORDS),
                ),
                (
                    "indie_category",
                    any_contains_keyword("categories", CATEGORY_KEYWORDS),
                ),
                (
                    "self_published",
                    (developer_count > 0) & set_equals("developers", "publishers"),
                ),
                ("small_team", developer_count <= 2),
            ],
            "large_team",
        )

    @staticmethod
    def keeps(rule: ColumnOrName) -> Column:
        """Check whether the named rule accepts the app."""
        return column(rule).isin(
            "indie_genre", "indie_category", "self_published", "small_team"
        )

    def is_indie(self) -> Column:
        """Check whether the collector accepts a flattened details response."""
        return self.keeps(self.deciding_rule())


COLLECTOR_RULES = CollectorRules()


def match_client_rule() -> Column:
    """Return the first matching store client rule. Only ``major_publisher`` rejects an app."""
    return first_match(
        [
            ("genre", any_contains_keyword("genres", CLIENT_GENRE_KEYWORDS)),
            ("category", any_contains_keyword("categories", CATEGORY_KEYWORDS)),
            ("major_publisher", any_contains_keyword("publishers", MAJOR_PUBLISHERS)),
        ],
        "default",
    )
