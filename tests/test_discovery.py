"""Test searches against brute force, estimates against exact values, and models on holdout data."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import duckdb
import pytest

from decantry.operators.components import connected_components
from decantry.operators.near_match import nearest_within_one_edit
from decantry.operators.sketches import frequent_values
from decantry.plans.discovery import profiles, suggestions
from decantry.plans.discovery.identity import vehicle_identity_clusters
from decantry.plans.discovery.linkage import link_rows_without_vin
from decantry.plans.discovery.vin_rules import choose_vin_rules, mine_vin_rules
from decantry.plans.schemas import (
    FLAT_VEHICLES,
    PLACEHOLDER_VIN,
    SOURCE_FINES,
    SOURCE_VEHICLES,
    VIN_POWERTRAIN_RULE,
)
from decantry.sources.tables import read_table
from tests import registers
from tests.support import (
    get_data_dir,
    create_df,
    rows_of,
    run_reference_sql,
    write_register,
)


@pytest.fixture(scope="module")
def tables() -> str:
    """Return a data directory with enough vehicles to train the models."""
    return get_data_dir("sf0.01")


def values(query, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in run_reference_sql(query, data_dir).to_pylist()
    ]


def vehicle(isn: int, vin: str, legacy_type: str | None, fuel: str | None) -> tuple:
    return isn, *[None] * 6, vin, legacy_type, fuel


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_on_chain_star_and_random_graphs(strained):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 400)
    chain = nodes[:150]
    star = nodes[150:250]
    random_nodes = nodes[250:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    edges += [tuple(rng.choices(random_nodes, k=2)) for _ in range(90)]
    actual = dict(
        rows_of(connected_components(create_df(strained, "a bigint, b bigint", edges)))
    )
    expected = reference_connected_components(nodes, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_identity_clusters_link_vins_and_plates_transitively(spark, odd):
    rows = values(
        f"""SELECT isn, if(length(vin) >= 17, nullif(left(vin, 17), '{PLACEHOLDER_VIN}'), NULL),
                   plate_no FROM clean_vehicles""",
        odd,
    )
    edges = [
        (left[0], right[0])
        for left, right in product(rows, rows)
        if any(a is not None and a == b for a, b in zip(left[1:], right[1:]))
    ]
    roots = reference_connected_components([isn for isn, *_ in rows], edges)
    sizes = Counter(roots.values())
    vin_counts = Counter(
        root for root, _ in {(roots[isn], vin) for isn, vin, _ in rows if vin}
    )
    expected = sorted(
        (isn, root, sizes[root], vin_counts[root]) for isn, root in roots.items()
    )
    assert rows_of(vehicle_identity_clusters(spark, odd)) == expected


def test_nearest_within_one_edit_matches_brute_force(spark):
    words = [
        "".join(word) for size in range(1, 6) for word in product("AB1", repeat=size)
    ]
    candidates = list(enumerate(random.Random(5).choices(words, k=60)))
    distances = duckdb.execute(
        "SELECT [[levenshtein(word, text) FOR text IN $2] FOR word IN $1]",
        [words, [text for _, text in candidates]],
    ).fetchall()[0][0]
    expected = [
        (word, min(row), row.count(min(row)), row.index(min(row)))
        for word, row in zip(words, distances)
        if min(row) <= 1
    ]
    queries_df = create_df(spark, "text string", [(word,) for word in words])
    candidates_df = create_df(spark, "id int, text string", candidates)
    matches_df = nearest_within_one_edit(queries_df, candidates_df, "text", "id")
    assert rows_of(matches_df) == sorted(expected)


@pytest.mark.parametrize("budget", [3, 20])
def test_choose_vin_rules_matches_greedy_reference(spark, tables, tmp_path, budget):
    candidates = sorted(row[:4] for row in values(mine_vin_rules, tables))
    unclassified = values(
        "SELECT vin FROM vehicles WHERE powertrain_code = 'UN'", tables
    )
    uncovered = {vin for (vin,) in unclassified}
    expected = []
    for step in range(1, budget + 1):
        coverage = {
            (wmi, pos, char, code): {
                v for v in uncovered if (v[:3], v[pos - 1]) == (wmi, char)
            }
            for wmi, pos, char, code in candidates
        }
        best = max(coverage, key=lambda candidate: len(coverage[candidate]))
        if coverage[best]:
            uncovered -= coverage[best]
            expected.append((step, *best, len(coverage[best]), len(uncovered)))

    selected_df = choose_vin_rules(spark, tables, out_dir=str(tmp_path), budget=budget)
    assert rows_of(selected_df) == expected
    proposals = rows_of(read_table(spark, str(tmp_path), "proposed_vin_rules"))
    assert [row[1] for row in proposals] == [
        (wmi.ljust(pos - 1, "_") + char).ljust(17, "_")
        for _, wmi, pos, char, *_ in expected
    ]


def test_column_profiles_are_exact_except_for_distinct_count(spark, tables):
    actual = {
        row[0]: row[1:] for row in rows_of(profiles.profile_fine_columns(spark, tables))
    }
    column_exprs = {name: name for name in SOURCE_FINES.text_columns}
    column_exprs |= {
        "offence_code": "unnest(offence_code)",
        "pay_meth": "unnest(payment).pay_meth",
    }
    assert actual.keys() == column_exprs.keys()
    for name, expr in column_exprs.items():
        ((*exact_stats, distinct_count),) = values(
            f"""SELECT count(*), count(*) - count(text), max(length(text)), count(DISTINCT text)
                FROM (SELECT nullif(trim(raw, ' '), '') AS text
                      FROM (SELECT {expr} AS raw FROM source_fines))""",
            tables,
        )
        assert actual[name] == (
            *exact_stats,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, tables):
    amounts = defaultdict(list)
    for status, amount, payments in values(
        "SELECT status, amount, payment FROM source_fines", tables
    ):
        code = (status or "").strip(" ") or None
        amounts["fine", code].append(amount)
        amounts["payment", code] += [
            payment and payment["pay_amt"] for payment in payments or []
        ]
    groups = {
        key: sorted(a for a in raw if a is not None) for key, raw in amounts.items()
    }
    result = rows_of(profiles.amount_quantiles(spark, tables))
    assert len(result) == 6 * sum(map(bool, groups.values()))
    for measure, code, percentile, count, amount in result:
        group = groups[measure, code]
        min_rank = bisect_left(group, amount) + 1
        max_rank = bisect_right(group, amount)
        tolerance = 0.002 * count + 1
        assert count == len(group) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_column(spark):
    key_expr = """CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm'
                  WHEN id % 9 > 0 THEN string(id) END AS key"""
    df = spark.range(200_000).selectExpr(key_expr)
    actual = rows_of(frequent_values(df, {"key": df["key"]}, share=0.01))
    assert actual == [("key", "hot", 200_000, pytest.approx(2000, abs=200))]


def test_find_hot_keys_detects_placeholder_values(spark, tables):
    actual = set(
        rows_of(profiles.find_hot_keys(spark, tables), "key_name", "key_value")
    )
    assert {
        ("plate_no", "NOREAD"),
        ("offender_id", "00000000"),
        ("vin", PLACEHOLDER_VIN),
    } <= actual


def test_plate_overlap_is_estimated_for_high_and_low_volume_periods(spark, tmp_path):
    fines = [(n, "F", f" P{n}", 20240101) for n in range(100_000)]
    fines += [
        (-1, "F", "P0", 0),
        (-2, "F", "P1", 0),
        (-3, "F", "X", 0),
        (-4, "F", " ", 20230101),
    ]
    vehicles = [(n, f"P{n} ") for n in range(200_000) if n % 10]
    data_dir = write_register(
        tmp_path, {SOURCE_FINES: fines, SOURCE_VEHICLES: vehicles}
    )
    plate_count = pytest.approx(100_000, rel=0.05)
    unmatched_count = pytest.approx(10_000, rel=0.1)
    assert rows_of(profiles.estimate_plate_overlap(spark, data_dir)) == [
        ("2024", 100_000, plate_count, unmatched_count),
        ("ALL", 100_003, plate_count, unmatched_count),
        ("NONE", 3, 3, 2),
    ]


def test_plate_overlap_returns_total_row_without_plates(spark, tmp_path):
    data_dir = write_register(
        tmp_path, {SOURCE_FINES: [(1, "F", None)], SOURCE_VEHICLES: []}
    )
    assert rows_of(profiles.estimate_plate_overlap(spark, data_dir)) == [
        ("ALL", 0, 0, 0)
    ]


def test_audit_sample_is_uniform_and_deterministic_per_seed(spark, tables, tmp_path):
    strata = defaultdict(list)
    for vin, source in values(
        "SELECT vin, powertrain_source FROM vehicles ORDER BY vin", tables
    ):
        strata[source].append(vin)
    sample = rows_of(profiles.audit_sample(spark, tables))
    for source, vins in strata.items():
        sampled_rows = [row[1:4] for row in sample if row[0] == source]
        size = len(vins)
        assert [row[:2] for row in sampled_rows] == [
            (n + 1, size) for n in range(min(size, 100))
        ]
        indices = {vins.index(vin) for *_, vin in sampled_rows}
        assert len(indices) == len(sampled_rows)
        assert (
            len(vins) < 200
            or 30 <= sum(index < len(vins) / 2 for index in indices) <= 70
        )

    reordered_sql = "FROM flat_vehicles UNION ALL FROM flat_vehicles ORDER BY isn DESC"
    duplicated = {FLAT_VEHICLES: run_reference_sql(reordered_sql, tables)}
    duplicated[VIN_POWERTRAIN_RULE] = run_reference_sql(
        "FROM vin_powertrain_rule", tables
    )
    assert (
        rows_of(profiles.audit_sample(spark, write_register(tmp_path, duplicated)))
        == sample
    )
    assert rows_of(profiles.audit_sample(spark, tables, seed=2)) != sample


def count_holdout_hits(predictions: list, data_dir: str) -> tuple[int, int, int]:
    """Count holdout rows, correct predictions, and correct make/model baseline predictions."""
    make_model = dict(
        values("SELECT vin, [make, model]::VARCHAR FROM vehicles", data_dir)
    )
    assert sorted(row.vin for row in predictions) == sorted(make_model)
    group_counts = defaultdict(Counter)
    totals = Counter()
    for row in predictions:
        if row.split_name == "TRAIN":
            group_counts[make_model[row.vin]][row.known_code] += 1
            totals[row.known_code] += 1
    assert all(
        row.predicted_code in totals and 0 <= row.confidence <= 1 for row in predictions
    )

    holdout = [row for row in predictions if row.split_name == "TEST"]
    baseline = [
        (group_counts[make_model[row.vin]] or totals).most_common(1)[0][0]
        for row in holdout
    ]
    baseline_hits = sum(
        label == row.known_code for label, row in zip(baseline, holdout)
    )
    return (
        len(holdout),
        sum(row.predicted_code == row.known_code for row in holdout),
        baseline_hits,
    )


def test_powertrain_predictions_beat_make_model_baseline(spark, tables, tmp_path):
    predictions_df = suggestions.predict_unknown_powertrain(
        spark, tables, out_dir=str(tmp_path)
    )
    holdout_size, model_hits, baseline_hits = count_holdout_hits(
        predictions_df.collect(), tables
    )
    assert holdout_size >= 500 and model_hits > baseline_hits
    accuracy_df = read_table(spark, str(tmp_path), "powertrain_accuracy")
    assert rows_of(accuracy_df) == [
        (holdout_size, model_hits, model_hits / holdout_size)
    ]


@pytest.mark.parametrize(
    ("models", "purity"), [(1200, 1.0), (60, 0.3)], ids=["sparse", "noisy"]
)
def test_uninformative_features_do_not_degrade_predictions(
    strained, tmp_path, models, purity
):
    rng = random.Random(1)
    fuels = ["petrol", "hybrid", "ev", "plug"]
    rows = []
    dominant_fuels = rng.choices(fuels, k=models)
    for isn in range(3000):
        model = rng.randrange(models)
        year = rng.randrange(1990, 2025)
        vin = f"M{model % 20:02d}{''.join(rng.choices('ABCDEFGHJKLMNPRSTUVWXYZ', k=5))}{isn:09d}"
        fuel = dominant_fuels[model] if rng.random() < purity else rng.choice(fuels)
        rows.append((isn, None, None, vin[:3], str(model), None, year, vin, None, fuel))
    data_dir = write_register(
        tmp_path, registers.build_lookup_tables() | {FLAT_VEHICLES: rows}
    )
    predictions_df = suggestions.predict_unknown_powertrain(strained, data_dir)
    holdout_size, model_hits, baseline_hits = count_holdout_hits(
        predictions_df.collect(), data_dir
    )
    assert model_hits >= baseline_hits - 0.02 * holdout_size


def test_suggestions_match_existing_mappings_for_common_type_codes(
    spark, tables, tmp_path
):
    result = suggestions.suggest_type_mappings(
        spark, tables, out_dir=str(tmp_path)
    ).collect()
    common = [
        row
        for row in result
        if row.vehicles >= 100 and row.mapped_type not in (None, "UN")
    ]
    assert common and all(row.suggested_type == row.mapped_type for row in common)
    unmapped = sorted(
        (r.source_type, r.suggested_type) for r in result if r.mapped_type is None
    )
    assert (
        rows_of(read_table(spark, str(tmp_path), "proposed_type_mappings"))
        == unmapped
        != []
    )


def test_learned_fuel_spellings_generalize_to_typos(spark, tmp_path):
    examples = [("FORZE", "zero emission")] * 35 + [("FORZG", "zero emission")] * 5
    examples += [("FORZG", "sans plomb")] * 50 + [("FORZG", "petrol"), ("FORZG", None)]
    examples += [("OTHER", "zero emision"), ("OTHER", "SANS PLOM")]
    rows = [
        vehicle(n, f"{vin}{n:012d}", None, fuel)
        for n, (vin, fuel) in enumerate(examples)
    ]
    data_dir = write_register(
        tmp_path, registers.build_lookup_tables() | {FLAT_VEHICLES: rows}
    )
    assert rows_of(
        suggestions.learn_fuel_spellings(spark, data_dir).drop("confidence")
    ) == [
        ("SANS PLOM", 1, 0, "PETROL"),
        ("sans plomb", 50, 50, "PETROL"),
        ("zero emision", 1, 0, "EV"),
        ("zero emission", 40, 40, "EV"),
    ]


def test_only_clear_majority_overrides_spelling_model(spark, tmp_path):
    examples = (
        [("FORZE", "VOLTS")] * 300
        + [("FORZG", "volts")] * 24
        + [("FORZE", "volts")] * 6
    )
    examples += [("FORZG", "Volts")] * 23 + [("FORZE", "Volts")] * 7
    rows = [
        vehicle(n, f"{vin}{n:012d}", None, fuel)
        for n, (vin, fuel) in enumerate(examples)
    ]
    data_dir = write_register(
        tmp_path, registers.build_lookup_tables() | {FLAT_VEHICLES: rows}
    )
    spellings_df = suggestions.learn_fuel_spellings(spark, data_dir)
    assert rows_of(
        spellings_df.selectExpr("fuel_desc", "suggested_code", "confidence > 0.5")
    ) == [
        ("VOLTS", "EV", True),
        ("Volts", "EV", True),
        ("volts", "PETROL", False),
    ]


@pytest.mark.parametrize(
    ("job", "columns", "from_one"),
    [
        (
            suggestions.predict_unknown_powertrain,
            ["predicted_code", "confidence"],
            ("EV", 2 / 3),
        ),
        (
            suggestions.suggest_type_mappings,
            ["suggested_type", "agreement"],
            ("PC", 1.0),
        ),
        (
            suggestions.learn_fuel_spellings,
            ["suggested_code", "confidence"],
            ("EV", 1.0),
        ),
    ],
)
def test_training_with_zero_or_one_labeled_example(
    spark, tmp_path, job, columns, from_one
):
    unlabeled = vehicle(1, "X" * 17, "X-OLD", "steam")
    labeled = vehicle(2, "FORZE" + "0" * 12, "SEDAN", "?")
    for rows, expected in ([unlabeled], (None, None)), ([unlabeled, labeled], from_one):
        source_tables = registers.build_lookup_tables() | {FLAT_VEHICLES: rows}
        data_dir = write_register(tmp_path / str(len(rows)), source_tables)
        assert rows_of(job(spark, data_dir), *columns) == [expected] * len(rows)


def test_record_linkage_recovers_masked_vins(spark, tables, tmp_path):
    true_vins = dict(
        values(
            f"""SELECT isn, vin FROM ranked
                WHERE place = 2 AND isn % 2 = 0 AND vin <> '{PLACEHOLDER_VIN}'""",
            tables,
        )
    )
    masked_vehicles = run_reference_sql(
        f"""SELECT * REPLACE (CASE WHEN isn NOT IN {list(true_vins)} THEN vin
                                   WHEN isn % 3 = 0 THEN left(trim(vin), 13)
                                   WHEN isn % 3 = 1 THEN '{PLACEHOLDER_VIN}' END AS vin)
            FROM flat_vehicles""",
        tables,
    )
    data_dir = write_register(tmp_path, {FLAT_VEHICLES: masked_vehicles})
    links = link_rows_without_vin(spark, data_dir).collect()
    evaluated = [row for row in links if row.isn in true_vins]
    accepted = [row for row in evaluated if row.accepted]
    assert len(evaluated) == len(true_vins) > 200
    assert sum(row.linked_vin == true_vins[row.isn] for row in evaluated) >= 0.85 * len(
        evaluated
    )
    assert sum(row.linked_vin == true_vins[row.isn] for row in accepted) >= 0.98 * len(
        accepted
    )
    assert len(accepted) >= 0.7 * len(evaluated)


def test_record_linkage_lists_each_row_without_valid_vin_once(strained, odd):
    vins = dict(
        values(f"SELECT isn, vin FROM ranked WHERE vin <> '{PLACEHOLDER_VIN}'", odd)
    )
    expected = sorted(
        {isn for (isn,) in values("SELECT isn FROM clean_vehicles", odd)} - set(vins)
    )
    links = link_rows_without_vin(strained, odd).collect()
    assert sorted(row.isn for row in links) == expected
    assert {row.defect for row in links} == {"MISSING", "SHORT", "PLACEHOLDER"}
    linked = [row for row in links if row.linked_vin]
    assert linked and all(
        r.linked_vin in vins.values() and 0 < r.probability < 1 for r in linked
    )
