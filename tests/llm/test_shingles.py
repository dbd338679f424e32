"""Near copies of one text are compared with that text, not each with each."""

from tidystage.llm.shingles import spokes


def test_groups_meet_in_the_member_that_shares_most(spark):
    # Set 50 shares a group with every other; 1 to 99 share one more with their neighbour.
    near = [(n, code) for n in range(1, 100) if n != 50 for code in (50, n, n % 99 + 1)]
    members = spark.createDataFrame(sorted(set(near)) + [(500, 7001), (500, 7002)], "part long, code long")
    found = {tuple(r) for r in spokes(members, "part").collect()}
    assert found == {(min(50, n), max(50, n)) for n in range(1, 100) if n != 50} | {(7001, 7002)}
