"""Entry points: one function per job, each taking ``(spark, source)`` and returning a DataFrame.

``source`` is a folder holding ``users``, ``sessions``, ``flights`` and ``hotels`` as parquet (or a
JDBC URL, see :func:`roamlens.sources.tables.read_table`). Jobs that must write a table write it
under a new folder inside the session's shared checkpoint folder and return what they wrote.
Analysis parameters use the defaults of :mod:`roamlens.config`: activity cutoff 2023-01-04, more
than seven recent sessions, ages on 2024-09-01, five segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.config import AS_OF, CLUSTER_FEATURES, SCALED_FEATURES, TABLES, fresh_output_dir, materialize
from roamlens.functions.columns import AGE_BANDS, OLDEST_BAND, age_group, age_years, global_values
from roamlens.operators import clustering, correlation, density, fares, funnel, hierarchy, profiling, reports, scaling, trips
from roamlens.operators import sessions as ops
from roamlens.operators import user_metrics as m
from roamlens.plans import changes, churn, demand, extract, features, ingest, segmentation
from roamlens.sources import sinks, sql_files
from roamlens.sources import tables as src
from roamlens.sources.tables import load_tables, read_table, register_views
from roamlens.streaming import sessions as streams

# Session-grain selections -------------------------------------------------------------------


def sessions_since(spark: SparkSession, source: str) -> DataFrame:
    """Every session row starting on or after the cutoff, repeats kept."""
    return ops.sessions_since(load_tables(spark, source).sessions)


def active_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Users with more than seven distinct sessions since the cutoff, and that count."""
    return ops.active_cohort(load_tables(spark, source).sessions)


def cohort_sessions(spark: SparkSession, source: str) -> DataFrame:
    """All sessions, of any date, of the active users, once per session id."""
    t = load_tables(spark, source)
    return ops.cohort_sessions(t.sessions, materialize(ops.active_cohort(t.sessions).select("user_id"), "active-users"))


def session_users(spark: SparkSession, source: str) -> DataFrame:
    """Sessions with their user's attributes; sessions of unknown users dropped."""
    t = load_tables(spark, source)
    return ops.session_users(t.sessions, t.users)


def session_trips(spark: SparkSession, source: str) -> DataFrame:
    """Every session with the flight and hotel of its trip."""
    t = load_tables(spark, source)
    return ops.session_trips(t.sessions, t.flights, t.hotels)


def flight_legs(spark: SparkSession, source: str) -> DataFrame:
    """Sessions with a flight, with home and destination coordinates."""
    t = load_tables(spark, source)
    return ops.flight_legs(t.sessions, t.flights, t.users)


# Per-user metrics ---------------------------------------------------------------------------


def _metrics(spark: SparkSession, source: str, *trips: str, routes: bool = False) -> DataFrame:
    """Per-user measures of the sessions and of the named trip tables only."""
    t = load_tables(spark, source)
    return m.cohort_metrics(t.users, t.sessions, **{name: getattr(t, name) for name in trips}, routes=routes)


def session_activity(spark: SparkSession, source: str) -> DataFrame:
    """Sessions, trips and clicks per active user."""
    return _metrics(spark, source).select("user_id", "total_sessions", "total_trips", "total_clicks", "average_clicks")


def cancelled_trips(spark: SparkSession, source: str) -> DataFrame:
    """Distinct cancelled trips per active user."""
    return _metrics(spark, source).select("user_id", "total_cancellations")


def booking_mix(spark: SparkSession, source: str) -> DataFrame:
    """Trip sessions per active user split into flight only, hotel only and both."""
    return _metrics(spark, source).select("user_id", "total_only_flights", "total_only_hotels", "total_together")


def booking_preferences(spark: SparkSession, source: str) -> DataFrame:
    """Shares of trip sessions that are flight only, hotel only and both."""
    return _metrics(spark, source).select("user_id", "total_trips", *m.booking_preference_columns())


def conversion_rate(spark: SparkSession, source: str) -> DataFrame:
    """Share of each active user's sessions that carry a trip."""
    return _metrics(spark, source).select("user_id", m.conversion_rate())


def cancellation_rate(spark: SparkSession, source: str) -> DataFrame:
    """Distinct cancelled trips over trip sessions."""
    return _metrics(spark, source).select("user_id", "total_trips", "total_cancellations", m.total_cancellation_rate())


def click_efficiency(spark: SparkSession, source: str) -> DataFrame:
    """Page clicks per trip session."""
    return _metrics(spark, source).select("user_id", m.click_efficiency())


def engagement_index(spark: SparkSession, source: str) -> DataFrame:
    """Average clicks times trips over total clicks."""
    return _metrics(spark, source).select("user_id", m.engagement_index())


def average_discounts(spark: SparkSession, source: str) -> DataFrame:
    """Mean offered flight and hotel discount fractions."""
    return _metrics(spark, source).select("user_id", *m.average_discount_columns())


def discount_proportions(spark: SparkSession, source: str) -> DataFrame:
    """Shares of sessions offering a flight-only, hotel-only or combined discount."""
    return _metrics(spark, source).select("user_id", *m.discount_proportion_columns())


def discount_responsiveness(spark: SparkSession, source: str) -> DataFrame:
    """Discount shares weighted by the booking mix."""
    return _metrics(spark, source).select("user_id", m.discount_responsiveness())


def average_checked_bags(spark: SparkSession, source: str) -> DataFrame:
    """Mean checked bags over sessions that have a flight."""
    return _metrics(spark, source, "flights").select("user_id", m.average_checked_bags())


def latest_session(spark: SparkSession, source: str) -> DataFrame:
    """Date of each active user's latest session end."""
    return _metrics(spark, source).select("user_id", "latest_session")


def nights_summary(spark: SparkSession, source: str) -> DataFrame:
    """Mean and total hotel nights, negative stays counted as 0 and 1 respectively."""
    return _metrics(spark, source, "hotels").select("user_id", *m.nights_columns())


def hotel_spend(spark: SparkSession, source: str) -> DataFrame:
    """Hotel spend after discounts, each stay priced at the user's total nights, and its mean."""
    return _metrics(spark, source, "hotels").select("user_id", *m.hotel_spend_columns())


def flight_spend(spark: SparkSession, source: str) -> DataFrame:
    """Flight fares after discounts."""
    return _metrics(spark, source, "flights").select("user_id", m.flight_spend())


def total_spend(spark: SparkSession, source: str) -> DataFrame:
    """Hotel plus flight spend."""
    spend = _metrics(spark, source, "flights", "hotels").select("user_id", m.hotel_spend_columns()[1], m.flight_spend())
    return spend.withColumn("total_usd_spent", F.col("total_hotel_usd_spent") + F.col("total_flight_usd_spent"))


def flight_routes(spark: SparkSession, source: str) -> DataFrame:
    """Distinct routes of each active user with the great-circle distance from home."""
    t = load_tables(spark, source)
    routes = m.flight_routes(t.sessions, t.flights, t.users)
    return routes.join(ops.active_cohort(t.sessions).select("user_id"), "user_id", "left_semi")


def discount_per_km(spark: SparkSession, source: str) -> DataFrame:
    """Offered flight discount per km, with the route-by-session totals."""
    return _metrics(spark, source, "flights", routes=True).where(F.col("routes") > 0).select("user_id", *m.discount_per_km_columns())


def _features(spark: SparkSession, source: str) -> DataFrame:
    return features.user_features(load_tables(spark, source))


def scaled_ads_per_km(spark: SparkSession, source: str) -> DataFrame:
    """Min-max scaled discount per km over users who have a route."""
    t = load_tables(spark, source)
    metrics = m.cohort_metrics(t.users, t.sessions, t.flights, routes=True).where(F.col("routes") > 0)
    per_km = materialize(metrics.select("user_id", m.discount_per_km_columns()[2]), "discount-per-km")
    bounds = global_values(per_km.agg(F.min("ads_per_km").alias("lo"), F.max("ads_per_km").alias("hi")))
    return per_km.withColumn("scaled_ads_per_km", m.min_max_scaled("ads_per_km", bounds["lo"], bounds["hi"]))


def _hotel_index(spark: SparkSession, source: str) -> DataFrame:
    rows = _metrics(spark, source, "hotels").select("user_id", m.hotel_spend_columns()[0], *m.discount_proportion_columns(), *m.average_discount_columns())
    return features.with_hotel_index(materialize(rows, "hotel-measures"))


def scaled_hotel_ads(spark: SparkSession, source: str) -> DataFrame:
    """Min-max scaled mean hotel spend; 0 without a priced stay."""
    return _hotel_index(spark, source).select("user_id", "scaled_hotel_ads")


def hotel_hunter_index(spark: SparkSession, source: str) -> DataFrame:
    """Scaled hotel spend times hotel discount share times mean hotel discount."""
    return _hotel_index(spark, source).select("user_id", "hotel_hunter_index")


def flight_hunter_index(spark: SparkSession, source: str) -> DataFrame:
    """Scaled discount per km times flight discount share times mean flight discount."""
    routes = F.coalesce("routes", F.lit(0)).alias("routes")
    measures = [m.discount_per_km_columns()[2], routes, *m.discount_proportion_columns(), *m.average_discount_columns()]
    rows = _metrics(spark, source, "flights", routes=True).select("user_id", *measures)
    return features.with_flight_index(materialize(rows, "flight-measures")).select("user_id", "flight_hunter_index")


def discount_overview(spark: SparkSession, source: str) -> DataFrame:
    """Trips, cancellations and discount measures per active user."""
    return _metrics(spark, source).select(
        "user_id",
        "total_trips",
        "total_cancellations",
        m.total_cancellation_rate(),
        *m.discount_proportion_columns(),
        m.discount_responsiveness(),
    )


def user_ages(spark: SparkSession, source: str) -> DataFrame:
    """Age in completed years on 2024-09-01 and the age band, for every user."""
    users = read_table(spark, source, "users")
    age = age_years("birthdate", AS_OF)
    return users.select("user_id", age.alias("age"), age_group(age).alias("age_group"))


def user_features(spark: SparkSession, source: str) -> DataFrame:
    """The 38-column feature table, written ordered by ``user_id`` and read back."""
    out = fresh_output_dir(spark, "user_features")
    features.write_user_features(_features(spark, source), out)
    return spark.read.parquet(out)


def preview(spark: SparkSession, source: str) -> DataFrame:
    """The first five rows of the feature table in ``user_id`` order, for a quick look."""
    return ops.preview(_features(spark, source), 5)


def session_extract(spark: SparkSession, source: str) -> DataFrame:
    """The 29-column session extract, written ordered by ``user_id`` and read back in that order."""
    out = fresh_output_dir(spark, "session_extract")
    extract.write_session_extract(extract.session_extract(load_tables(spark, source)), out)
    return spark.read.parquet(out).orderBy("user_id", "session_end", "trip_id")


# Trips, visits and forecasts ----------------------------------------------------------------


def trip_timing(spark: SparkSession, source: str) -> DataFrame:
    """How recently and how often each active user travels, and how far ahead they book."""
    t = load_tables(spark, source)
    cohort = t.users.select("user_id").join(ops.active_cohort(t.sessions), "user_id", "left_semi")
    return trips.trip_timing(cohort, t.sessions, t.flights, t.hotels)


def booking_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Visits, bookings and users who give up, per step of a search."""
    return funnel.booking_funnel(read_table(spark, source, "sessions"))


def impute_fares(spark: SparkSession, source: str) -> DataFrame:
    """Each flight's fare as other flights suggest it, in place of missing ones."""
    return fares.impute_fares(read_table(spark, source, "flights"))


def predict_churn(spark: SparkSession, source: str) -> DataFrame:
    """Probability that a user stays away from May 2023 on; a fifth of the users is held out to check it."""
    t = load_tables(spark, source)
    return churn.churn_probabilities(t.users, t.sessions, F.col("user_id") % 5 == 0)


def forecast_destination_demand(spark: SparkSession, source: str) -> DataFrame:
    """Forecast and actual flight bookings per destination in the four weeks from 3 July 2023 on."""
    t = load_tables(spark, source)
    return demand.forecast_demand(t.sessions, t.flights)


# Profiles -----------------------------------------------------------------------------------


def _cohort_users(spark: SparkSession, source: str) -> DataFrame:
    """Active users with their attributes and age."""
    t = load_tables(spark, source)
    cohort = t.users.join(ops.active_cohort(t.sessions).select("user_id"), "user_id", "left_semi")
    age = age_years("birthdate", AS_OF)
    return cohort.withColumn("age", age).withColumn("age_group", age_group(age))


def age_summary(spark: SparkSession, source: str) -> DataFrame:
    """Mean and median age of the active cohort."""
    return profiling.mean_median(_cohort_users(spark, source), "age")


def approx_age_median(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median age of the active cohort, from a fixed-size sketch."""
    return profiling.approx_median(_cohort_users(spark, source), "age")


def demographic_shares(spark: SparkSession, source: str) -> DataFrame:
    """Share of active users per gender, marital status, children and age band."""
    return profiling.category_shares(_cohort_users(spark, source), ["gender", "married", "has_children", "age_group"])


def top_home_places(spark: SparkSession, source: str) -> DataFrame:
    """The ten most common home countries and cities of active users."""
    return profiling.top_values(_cohort_users(spark, source), ["home_country", "home_city"], n=10)


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Exact row count of each source table."""
    return src.table_row_counts({name: read_table(spark, source, name) for name in TABLES})


def key_checks(spark: SparkSession, source: str) -> DataFrame:
    """Repeated and NULL merge keys per table (user id in users, trip id in flights and hotels)."""
    return src.key_checks({name: read_table(spark, source, name) for name in TABLES})


def table_column_info(spark: SparkSession, source: str) -> DataFrame:
    """Type and non-null count of every column of the four tables."""
    return src.table_column_info({name: read_table(spark, source, name) for name in TABLES})


def describe_features(spark: SparkSession, source: str) -> DataFrame:
    """Summary statistics of every column of the user feature table."""
    return profiling.describe_columns(_features(spark, source))


# Scaling, clustering, correlation -----------------------------------------------------------


#: The values of the text demographics that get an indicator.
LEVELS = {"gender": ["F", "M", "O"], "age_group": [*(label for _, _, label in AGE_BANDS), OLDEST_BAND]}


def one_hot_features(spark: SparkSession, source: str) -> DataFrame:
    """The clustering features (plus the text demographics) one-hot encoded, numeric ones unchanged."""
    feats = scaling.fill_zero(_features(spark, source), ["total_nights"])
    return scaling.one_hot(feats.select("user_id", *CLUSTER_FEATURES, "gender", "age_group"), LEVELS)


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    """Z-scores of the seventeen clustering features."""
    return segmentation.standardized_vectors(load_tables(spark, source))


def fit_segments(spark: SparkSession, source: str) -> DataFrame:
    """Five k-means segments, the best of ten seeded restarts: centroid and size per segment."""
    scaled = materialize(segmentation.standardized_vectors(load_tables(spark, source)), "scaled_vectors")
    fit = clustering.fit_segments(scaled, SCALED_FEATURES)
    return clustering.segment_table(scaled, SCALED_FEATURES, fit)


def assign_segments(spark: SparkSession, source: str) -> DataFrame:
    """Nearest of the five fixed centroids (the five lowest user ids) for each active user."""
    return segmentation.reference_segments(load_tables(spark, source)).select("user_id", "cluster")


def elbow_curve(spark: SparkSession, source: str) -> DataFrame:
    """Inertia for k = 1..14, best of ten seeded restarts each."""
    scaled = materialize(segmentation.standardized_vectors(load_tables(spark, source)), "scaled_vectors")
    return clustering.elbow_curve(scaled, SCALED_FEATURES)


def silhouette_by_k(spark: SparkSession, source: str) -> DataFrame:
    """Silhouette of the best fit for k = 2..14, and the k where it is greatest."""
    scaled = materialize(segmentation.standardized_vectors(load_tables(spark, source)), "scaled_vectors")
    return clustering.silhouette_by_k(scaled, SCALED_FEATURES)


def segment_tree(spark: SparkSession, source: str) -> DataFrame:
    """Each active user's segment when there are 2, 3, ... 14 nested segments."""
    scaled = materialize(segmentation.standardized_vectors(load_tables(spark, source)), "scaled_vectors")
    return hierarchy.segment_tree(scaled, SCALED_FEATURES)


def density_segments(spark: SparkSession, source: str) -> DataFrame:
    """Dense groups of active users with at least five neighbours within a distance of 2, and the users in none."""
    scaled = materialize(segmentation.standardized_vectors(load_tables(spark, source)), "scaled_vectors")
    return density.density_clusters(scaled, SCALED_FEATURES, radius=2.0, min_rows=5)


def segment_changes(spark: SparkSession, source: str) -> DataFrame:
    """Each active user's segment, and the one they were in before May 2023."""
    return changes.changes_since(load_tables(spark, source))


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pearson correlation of every pair of the seventeen clustering features."""
    return correlation.correlation_matrix(_features(spark, source), CLUSTER_FEATURES)


def correlated_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Feature pairs with absolute correlation above 0.8."""
    matrix = correlation.correlation_matrix(_features(spark, source), CLUSTER_FEATURES)
    return correlation.correlated_pairs(matrix, CLUSTER_FEATURES)


# Segment reports (on the reproducible segmentation) -----------------------------------------


def _segments(spark: SparkSession, source: str) -> DataFrame:
    return segmentation.reference_segments(load_tables(spark, source))


def label_segments(spark: SparkSession, source: str) -> DataFrame:
    """Each active user's segment and its perk."""
    return _segments(spark, source).select("user_id", "cluster", "cluster_label")


def segment_members(spark: SparkSession, source: str) -> DataFrame:
    """The users of segment 0."""
    return reports.segment_members(_segments(spark, source), 0).select("user_id", "cluster", "cluster_label")


def segment_points(spark: SparkSession, source: str) -> DataFrame:
    """Total spend against conversion rate, with the segment, per active user."""
    return reports.segment_points(_segments(spark, source), "total_usd_spent", "conversion_rate")


def segment_means(spark: SparkSession, source: str) -> DataFrame:
    """Mean of each scaled feature per segment."""
    return reports.segment_means(_segments(spark, source), SCALED_FEATURES)


def segment_profile_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Segment means in long form, per feature and perk."""
    return reports.segment_profile_matrix(_segments(spark, source), SCALED_FEATURES)


def segment_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Users and percentage per perk."""
    return reports.segment_sizes(_segments(spark, source))


def segment_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Married and unmarried users per perk, with within-perk percentages."""
    return reports.segment_crosstab(_segments(spark, source), "married")


def segment_behaviour_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sums of trips, cancellations and conversion rates per segment."""
    return reports.segment_totals(_segments(spark, source), ["total_trips", "total_cancellations", "conversion_rate"])


def segment_preference_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sums of the three booking preferences per segment."""
    return reports.segment_totals(_segments(spark, source), ["prefers_hotels", "prefers_flights", "prefers_both"])


def segment_discount_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sums of discount responsiveness and mean discounts per segment."""
    return reports.segment_totals(
        _segments(spark, source), ["discount_responsiveness", "average_flight_discount", "average_hotel_discount"]
    )


def segment_finance_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sums of hotel, flight and total spend per segment."""
    return reports.segment_totals(_segments(spark, source), ["total_hotel_usd_spent", "total_flight_usd_spent", "total_usd_spent"])


def top_cities_per_segment(spark: SparkSession, source: str) -> DataFrame:
    """The five most common home cities per perk."""
    return reports.top_values_per_segment(_segments(spark, source), "home_city", 5)


def top_age_groups_per_segment(spark: SparkSession, source: str) -> DataFrame:
    """The five most common age bands per perk."""
    return reports.top_values_per_segment(_segments(spark, source), "age_group", 5)


def segment_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """City and segment shares of the users kept in each perk's top five cities."""
    top = reports.top_values_per_segment(_segments(spark, source), "home_city", 5)
    return reports.segment_hierarchy(top, "home_city")


# End to end and input/output ----------------------------------------------------------------


def segment_customers(spark: SparkSession, source: str) -> DataFrame:
    """The 57-column segmented users from a fresh five-segment fit."""
    segmented, _ = segmentation.segment_customers(load_tables(spark, source))
    return segmented


def export_segments_csv(spark: SparkSession, source: str) -> DataFrame:
    """Export the segmented users as CSV with a header, and read the export back."""
    segmented, _ = segmentation.segment_customers(load_tables(spark, source))
    out = fresh_output_dir(spark, "segments_csv")
    sinks.export_csv(segmented, out, order_by=["user_id"])
    return spark.read.option("header", True).option("escape", '"').schema(segmented.schema).csv(out)


def ingest_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Clean sessions table from the raw session rows; unknown users quarantined."""
    out = fresh_output_dir(spark, "ingest")
    users = read_table(spark, source, "users")
    return ingest.ingest_sessions(spark, f"{source.rstrip('/')}/sessions.parquet", users, f"{out}/sessions", f"{out}/quarantine")


def run_sql_file(spark: SparkSession, source: str) -> DataFrame:
    """Run the saved cohort-activity query over the four tables, registered as views."""
    isolated = spark.newSession()
    register_views(load_tables(isolated, source))
    return sql_files.run_sql_file(isolated, str(sql_files.QUERIES / "cohort_activity.sql"))


# Streaming -----------------------------------------------------------------------------------


def _merged_sessions(spark: SparkSession, source: str, out: str) -> str:
    """Stream the session files into a sessions table below ``out``; returns its path."""
    # A pattern, because a stream reads a table that is one file as well as a folder of files only by a pattern.
    files = src.table_path(source, "{sessions}")
    streams.start_sessions_upsert(spark, files, f"{out}/sessions", f"{out}/sessions-checkpoint").awaitTermination()
    return f"{out}/sessions"


def stream_sessions_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Stream the session files into a table keyed by session id, then read the table."""
    return streams.read_sessions_table(spark, _merged_sessions(spark, source, fresh_output_dir(spark, "sessions_upsert")))


def stream_user_activity(spark: SparkSession, source: str) -> DataFrame:
    """Stream the merged sessions into per-user totals, then read the current totals."""
    out = fresh_output_dir(spark, "user_activity")
    stream = streams.read_session_stream(spark, _merged_sessions(spark, source, out))
    streams.start_user_table(streams.user_activity(stream), f"{out}/log", f"{out}/checkpoint").awaitTermination()
    return streams.current_rows(spark, f"{out}/log")


def stream_active_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Stream the merged sessions into per-user recent-session counts, then read the current counts."""
    out = fresh_output_dir(spark, "active_cohort")
    stream = streams.read_session_stream(spark, _merged_sessions(spark, source, out))
    streams.start_user_table(streams.recent_activity(stream), f"{out}/log", f"{out}/checkpoint").awaitTermination()
    return streams.current_rows(spark, f"{out}/log")
