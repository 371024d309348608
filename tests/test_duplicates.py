"""Tests for near-duplicate name detection against an all-pairs comparison."""

from random import Random

from accessgov.plans import insights
from accessgov.plans.statements import load_statements
from tests.helpers import DEFAULT_APP, assert_matches_sql, collect_as_dict, write_tables


def inventory(data_dir, names_by_id):
    return write_tables(
        data_dir,
        app_inventory=[
            DEFAULT_APP | {"app_id": app_id, "app_name": name}
            for app_id, name in names_by_id.items()
        ],
    )


def test_matches_names_at_edit_distance_one_but_not_two(spark, tmp_path):
    rng, names = Random(7), []
    for length in range(7, 15):
        for position in range(length + 1):
            for delete_count, inserted_text in (
                (0, "z"),
                (1, "z"),
                (1, ""),
                (2, "zz"),
                (0, "zz"),
            ):
                name = "".join(rng.choices("abcdefgh", k=length))
                names += [
                    name,
                    name[:position] + inserted_text + name[position + delete_count :],
                ]
    data_dir = inventory(
        tmp_path, {f"A{index}": name for index, name in enumerate(names)}
    )
    groups_df = insights.duplicate_app_groups(spark, data_dir)
    assert (
        400
        < assert_matches_sql(
            groups_df, data_dir, load_statements()["duplicate_app_groups"]
        )
        < 600
    )


def test_long_names_are_compared_in_full(spark, tmp_path):
    long_name = "".join(Random(8).choices("abcdefgh", k=4000))
    names_by_id = {
        "A1": long_name,
        "A2": long_name[:-1] + "z",
        "A3": long_name[:1500] + long_name[1501:],
        "A4": long_name[:-3] + "zzz",
    }
    groups_df = insights.duplicate_app_groups(spark, inventory(tmp_path, names_by_id))
    assert collect_as_dict(groups_df, "app_id", "group_id") == {
        "A1": "A1",
        "A2": "A1",
        "A3": "A1",
    }
