"""Streaming jobs over the wish lists."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from offerloom.factors import training
from offerloom.factors.model import FactorModel
from offerloom.factors.scoring import top_courses
from offerloom.functions.lineage import materialize
from offerloom.functions.measures import write_with_metrics
from offerloom.functions.summaries import symmetric_difference
from offerloom.operators import interactions, recommendations, wishes
from offerloom.operators.searches import USER_COURSE_KEYS
from offerloom.plans.marketplace import MODEL_LOOKUPS
from offerloom.plans.models import WISH_MODEL, get_model_tables
from offerloom.plans.recipes import STRATEGIES_BY_VERSION
from offerloom.plans.run import Run, ConfigSource
from offerloom.sources.schemas import COUNT, ID, REAL, SERVING_SCHEMA, TEXT, columns
from offerloom.sources.tables import PendingCommit, TableSpec
from offerloom.streaming.runner import read_source_stream, run_stateful_stream
from offerloom.streaming.served import resolve_stream_publication

WISH_VERSION = "3.0"

PAIR_TABLES = {
    "pairs": TableSpec(columns(base_user_id=ID, canonical_course_id=ID, rating=REAL))
}

_WISH_SCHEMA = columns(base_user_id=ID, canonical_course_id=ID, city=TEXT)
_RECOMMENDATION_FIELDS = [
    SERVING_SCHEMA[name] for name in recommendations.RECOMMENDATION_COLUMNS
]
REFRESH_TABLES = {
    "wish_lists": TableSpec(_WISH_SCHEMA),
    "recommendations": TableSpec(
        StructType([*_RECOMMENDATION_FIELDS, StructField("revision", COUNT)]),
        key=["base_user_id"],
    ),
}


def stream_wish_interactions(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Append deduplicated user-course training pairs for the wish model as wishes arrive."""
    run = Run(spark, source)
    run.market.keep("reachable_identities")

    def append_new_pairs(batch: DataFrame, pending: PendingCommit) -> None:
        pairs = wishes.wished_courses(
            batch, run.market.reachable_identities, run.market.identity_join
        )
        pending.append_unseen(
            "pairs", interactions.to_implicit_ratings(pairs), USER_COURSE_KEYS
        )

    return run_stateful_stream(
        run,
        "wish_interactions",
        PAIR_TABLES,
        read_source_stream(run, "wishes"),
        append_new_pairs,
    ).read("pairs")


def stream_model_refresh(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Incrementally train the saved wish model as wishes arrive, and maintain one publication of version 3.0.

    The first batch, and then one in every `retrain_every` batches with new wishes, warm-starts training on all wishes
    so far. If wishes arrive through an inbox, the wishes table is included too. Other batches only solve the factors
    for their own users and for new courses, then rescore those users and any user whose top courses include a new one.
    After every batch, the publication exactly reflects the saved factors and the wishes so far. Only the rows of
    users with changes are rewritten.

    Returns the publication's rows. The `revision` column identifies the batch in which each row last changed.
    """
    run = Run(spark, source)
    run.market.keep("user_contacts", *MODEL_LOOKUPS)
    run.market.share_lookups()
    run.market.keep("reachable_identities")
    state = run_stateful_stream(
        run,
        "model_refresh",
        REFRESH_TABLES,
        read_source_stream(run, "wishes"),
        _ModelRefresh(run).apply,
    )
    published_df = resolve_stream_publication(run, state, WISH_VERSION).stamp(
        state.read("recommendations")
    )
    return published_df.select(*SERVING_SCHEMA.names, "revision")


class _ModelRefresh:
    """Applies a batch of wishes to the saved model, the serving table and the stream's state tables, in that order.

    The model update is tagged with the pending revision number, so a batch replayed after a restart reuses the saved
    factors instead of training again.
    """

    def __init__(self, run: Run) -> None:
        self._run = run
        self._saved = get_model_tables(run, WISH_MODEL)
        self._name = f"refresh-{hashlib.sha256(run.folder.encode()).hexdigest()[:12]}"

    def apply(self, batch: DataFrame, pending: PendingCommit) -> None:
        config = self._run.config
        serving = self._run.serving
        n_refreshes = pending.notes.get("refreshes", 0)
        publication = resolve_stream_publication(self._run, pending, WISH_VERSION)
        new_wishes = self._take_in(batch, pending)
        needs_refresh = not n_refreshes or not new_wishes.isEmpty()
        should_retrain = (
            needs_refresh and n_refreshes % config.training.retrain_every == 0
        )
        if should_retrain and "wishes" in config.streaming.inboxes:
            self._take_in(self._run.market.sources["wishes"], pending)
        if needs_refresh:
            self._advance_model(pending, None if should_retrain else new_wishes)
        model_commit = self._saved.current()
        is_model_replaced = (
            model_commit.number != pending.notes.get("model_commit", 0) + needs_refresh
        )
        pending.notes.update(
            refreshes=n_refreshes + needs_refresh, model_commit=model_commit.number
        )

        changes = None
        if should_retrain or is_model_replaced:
            changes = self._recommend(pending, FactorModel.read(model_commit))
        elif needs_refresh:
            changes = self._recommend(
                pending,
                FactorModel.read(model_commit),
                self._concerned_users(new_wishes),
            )
        if not n_refreshes or publication.name not in serving.publications():
            serving.revise(
                publication, pending.read("recommendations").drop("revision")
            )
        elif changes:
            serving.revise(publication, *changes)
        if config.streaming.clean_up:
            self._saved.clean_up()

    def _take_in(self, incoming_wishes: DataFrame, pending: PendingCommit) -> DataFrame:
        """Append unseen wishes to the stored wish lists and return the inserted rows."""
        market = self._run.market
        eligible_wishes = wishes.counted_wishes(
            incoming_wishes, market.reachable_identities, market.identity_join
        )
        entries = (
            wishes.with_city_names(eligible_wishes, market.sources["cities"])
            .select(*_WISH_SCHEMA.names)
            .distinct()
        )
        return pending.append_unseen("wish_lists", entries, _WISH_SCHEMA.names)

    def _advance_model(self, state: PendingCommit, users: DataFrame | None) -> None:
        """Extend the saved model with the wishes of `users`, or continue training on all wishes if `users` is None."""
        training_config = self._run.config.training
        seed = self._run.config.seed
        if self._saved.is_done(self._name, state.number):
            return
        pairs = materialize(
            _filter_by_users(state.read("wish_lists"), users)
            .select(*USER_COURSE_KEYS)
            .distinct()
        )
        with self._saved.change(self._name, state.number) as model_commit:
            model = FactorModel.read(model_commit)
            if model is None:
                training.fit(
                    pairs, training_config.model, training_config.rounds, seed
                ).write(model_commit)
            elif users is None:
                training.continue_training(
                    pairs, model, training_config.refresh_rounds, seed
                ).write(model_commit)
            else:
                training.extend_saved_model(model_commit, pairs)

    def _concerned_users(self, new_wishes: DataFrame) -> DataFrame:
        """Return users who have new wishes or whose top courses include one just added to the model."""
        model = FactorModel.read(self._saved.current())
        previous_model = FactorModel.read(self._saved.previous())
        users = new_wishes.select("base_user_id")
        new_courses, metrics = write_with_metrics(
            model.courses.join(previous_model.courses, "id", "left_anti").select("id")
        )
        if metrics["n_rows"]:
            top_courses_df = top_courses(
                model, STRATEGIES_BY_VERSION[WISH_VERSION].learned
            )
            new_course_matches = top_courses_df.join(
                new_courses.toDF("canonical_course_id"),
                "canonical_course_id",
                "left_semi",
            )
            users = users.union(new_course_matches.select("base_user_id"))
        return materialize(users.distinct())

    def _recommend(
        self, pending: PendingCommit, model: FactorModel, users: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None] | None:
        """Recompute recommendations for `users`, or for all users if None.

        Returns all rows of the users whose recommendations changed, along with those users, or None if nothing changed.
        On the stream's first write every row is new, so the rows are stored without computing a diff.
        """
        market = self._run.market
        wish_lists, old_recs = (
            _filter_by_users(pending.read(name), users) for name in REFRESH_TABLES
        )
        if users is not None:
            wish_lists = materialize(wish_lists)
            old_recs = materialize(old_recs)
            model = model.for_users(users)
        market.use(
            {"wish_lists": wish_lists.join(market.user_contacts, "base_user_id")}
        )
        new_recs = STRATEGIES_BY_VERSION[WISH_VERSION].recommend(market, model)
        if not pending.has("recommendations"):
            return (
                pending.replace(
                    "recommendations",
                    new_recs.withColumn("revision", lit(pending.number)),
                ),
                users,
            )
        new_recs = materialize(new_recs)
        changed_users, metrics = write_with_metrics(
            symmetric_difference(old_recs.drop("revision"), new_recs)
            .select("base_user_id")
            .distinct()
        )
        if not metrics["n_rows"]:
            return None
        updated_recs = _filter_by_users(new_recs, changed_users)
        recs_with_revision = updated_recs.join(
            old_recs, new_recs.columns, "left"
        ).fillna({"revision": pending.number})
        pending.upsert("recommendations", recs_with_revision, removed=changed_users)
        return updated_recs, changed_users


def _filter_by_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    return df if users is None else df.join(users, "base_user_id", "left_semi")
