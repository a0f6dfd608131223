"""Sparse training features and their LIBSVM text.

A feature specification is a list of :class:`Feature` entries: a fixed 1-based
index, a name, a column expression for the value, the text to print, and a
rule that omits the feature from a row. :func:`assemble` turns the
specification into an ``array<struct<idx:int, value:double, text:string>>``
column with ascending indices; :func:`libsvm_line` renders ``label<TAB>`` then
``idx:text`` pairs, each followed by a space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_TYPE = "array<struct<idx:int,value:double,text:string>>"


@dataclass(frozen=True)
class Feature:
    idx: int
    name: str
    value: Column
    text: Column
    keep: Column


def integer_feature(idx: int, name: str, value: Column, keep: Column | None = None) -> Feature:
    """An integer-valued feature (counts, codes, hashes) printed without a fraction."""
    v = value.cast("bigint")
    return Feature(idx, name, v.cast("double"), v.cast("string"), keep if keep is not None else F.lit(True))


def float_feature(idx: int, name: str, value: Column, keep: Column | None = None) -> Feature:
    """A 32-bit float feature printed as Java prints a float (``3.0``, ``4.3``)."""
    v = value.cast("float")
    return Feature(idx, name, v.cast("double"), v.cast("string"), keep if keep is not None else F.lit(True))


def slot_features(first_idx: int, name: str, slots: Column, width: int, keep: Column | None = None) -> list[Feature]:
    """Consecutive indices from an indicator-slot array column."""
    return [integer_feature(first_idx + i, f"{name}[{i}]", F.get(slots, i), keep) for i in range(width)]


def assemble(spec: list[Feature]) -> Column:
    """The kept features of a row, in ascending index order."""
    ordered = sorted(spec, key=lambda f: f.idx)
    entries = F.array(*[
        F.when(f.keep, F.struct(F.lit(f.idx).alias("idx"), f.value.alias("value"), f.text.alias("text")))
        for f in ordered])
    return F.filter(entries, lambda e: e.isNotNull()).cast(FEATURE_TYPE)


def render_pairs(features: Column | str) -> Column:
    """``idx:text `` for every feature, each followed by a space."""
    feats = F.col(features) if isinstance(features, str) else features
    return F.array_join(F.transform(feats, lambda e: F.concat(e["idx"].cast("string"), F.lit(":"), e["text"],
                                                              F.lit(" "))), "")


def libsvm_line(label: Column | str, features: Column | str, sep: str = "\t") -> Column:
    """``label<sep>idx:value idx:value ... `` with a space after each pair."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.concat(lab.cast("string"), F.lit(sep), render_pairs(features))


def dense_values(features: Column | str, size: int) -> Column:
    """The sparse features as a dense ``array<double>`` of ``size`` slots (missing features are 0)."""
    feats = F.col(features) if isinstance(features, str) else features
    by_idx = F.map_from_entries(F.transform(feats, lambda e: F.struct(e["idx"], e["value"])))
    # As the only element of an array, the map is built once a row and not once a slot.
    slots = F.sequence(F.lit(1), F.lit(size))
    return F.transform(F.array(by_idx), lambda found: F.transform(slots, lambda i: F.coalesce(F.element_at(found, i), F.lit(0.0))))[0]


def dictionary(spec: list[Feature]) -> list[tuple[int, str]]:
    """(index, name) of every feature of a specification."""
    return [(f.idx, f.name) for f in sorted(spec, key=lambda f: f.idx)]


def name_features(df: DataFrame, features: str, spec: list[Feature], keys: list[str]) -> DataFrame:
    """One row per written feature: the row's keys, ``idx``, feature ``name`` and ``value``.

    The names come from the specification (a list as long as the number of
    feature indices), attached with a lookup expression rather than a join.
    """
    names = F.create_map(*[x for idx, name in dictionary(spec) for x in (F.lit(idx), F.lit(name))])
    exploded = df.select(*keys, F.inline(features))
    return exploded.select(*keys, "idx", F.element_at(names, F.col("idx")).alias("name"), "value")
