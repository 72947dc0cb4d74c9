"""Training signals and recommendation strategies for each trained model version."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from offerloom.factors.model import DEFAULT_TOP_K, FactorModel
from offerloom.factors.scoring import top_courses
from offerloom.functions.summaries import union_all
from offerloom.operators.recommendations import offers_for_searchers, offers_for_wishers
from offerloom.operators.searches import USER_COURSE_KEYS, first_search
from offerloom.plans.marketplace import Marketplace
from offerloom.plans.models import SEARCH_MODEL, WISH_MODEL


@dataclass(frozen=True)
class TrainingSignal:
    """A model's training input: a derived `table`, a selector for each user's `own` courses, and an `offer` lookup."""

    model: str
    table: str
    own: Callable[[DataFrame], DataFrame]
    offer: Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class RecommendationStrategy:
    """Selects a user's courses: the top `learned` model predictions and, optionally, their own from the same signal."""

    signal: TrainingSignal
    with_own: bool
    learned: int

    def propose(
        self, history_df: DataFrame, model: FactorModel | None = None
    ) -> DataFrame:
        """Return candidate user-course pairs for the signal's table. A pair both own and predicted appears twice."""
        candidate_dfs = [self.signal.own(history_df)] if self.with_own else []
        if self.learned:
            candidate_dfs.append(top_courses(model, self.learned))
        return union_all(df.select(*USER_COURSE_KEYS) for df in candidate_dfs)

    def recommend(
        self, market: Marketplace, model: FactorModel | None = None
    ) -> DataFrame:
        """Return the cheapest local offers for the candidate courses, with their purchase probabilities."""
        history_df = getattr(market, self.signal.table)
        candidates_df = self.propose(history_df, model)
        return self.signal.offer(
            candidates_df, history_df, market.cheapest_offers, market.search_buy_rates
        )


SEARCH_SIGNAL = TrainingSignal(
    SEARCH_MODEL, "top_searches", first_search, offers_for_searchers
)
WISH_SIGNAL = TrainingSignal(
    WISH_MODEL, "wish_lists", lambda wishes_df: wishes_df, offers_for_wishers
)
STRATEGIES_BY_VERSION = {
    "1.0": RecommendationStrategy(SEARCH_SIGNAL, with_own=False, learned=DEFAULT_TOP_K),
    "2.0": RecommendationStrategy(
        SEARCH_SIGNAL, with_own=True, learned=DEFAULT_TOP_K - 1
    ),
    "3.0": RecommendationStrategy(
        WISH_SIGNAL, with_own=True, learned=DEFAULT_TOP_K - 1
    ),
}
