"""Dataset specs and the id layouts of the frequency vocabularies.

Every layout ranks the kept values of a field by count descending, then value ascending (code point order), and
gives rank r = 1..K. The layouts differ only in the numbers below, so they are values of one policy class:

| layout  | kept if       | first id        | field size | kept id        | rare / unseen | missing    |
|---------|---------------|-----------------|------------|----------------|---------------|------------|
| shared  | count >= min  | 1 + numerics    | K          | off + r - 1    | 1 (global)    | 0 (global) |
| display | count > 10    | 13              | K + 2      | off + r + 1    | off + 1       | off + 1    |
| mobile  | count >= 5    | 0               | K + 1      | off + r        | off           | off        |
| search  | count >= 1    | 1               | K + 1      | off + r        | off           | off        |
| shop    | count > 5     | 0               | K + 1      | off + r        | off           | off        |
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class LayoutPolicy:
    name: str
    min_count: int = 1
    strict: bool = False
    start: int = 0
    reserved: int = 1
    kept_shift: int = 0
    fallback_shift: int | None = 0
    global_rare_id: int | None = None
    global_missing_id: int | None = None
    per_field_min: Mapping[str, int] = field(default_factory=dict)
    missing_values: tuple[str, ...] = ()

    def threshold(self, field_name: str) -> int:
        return self.per_field_min.get(field_name, self.min_count)

    def with_start(self, start: int) -> "LayoutPolicy":
        return replace(self, start=start)


def shared_policy(min_count: int = 5, numeric_fields: int = 0) -> LayoutPolicy:
    return LayoutPolicy("shared", min_count=min_count, strict=False, start=1 + numeric_fields, reserved=0,
                        kept_shift=-1, fallback_shift=None, global_rare_id=1, global_missing_id=0)


def display_policy(min_count: int = 10, start: int = 13) -> LayoutPolicy:
    return LayoutPolicy("display", min_count=min_count, strict=True, start=start, reserved=2, kept_shift=1,
                        fallback_shift=1)


def mobile_policy(min_count: int = 5, per_field_min: Mapping[str, int] | None = None) -> LayoutPolicy:
    return LayoutPolicy("mobile", min_count=min_count, strict=False, start=0, reserved=1, kept_shift=0,
                        fallback_shift=0, per_field_min=dict(per_field_min or {}))


def search_policy() -> LayoutPolicy:
    return LayoutPolicy("search", min_count=1, strict=False, start=1, reserved=1, kept_shift=0, fallback_shift=0)


def shop_policy(min_count: int = 5) -> LayoutPolicy:
    # Shop ids that mean "no value": never counted, always encoded as the field's fallback id.
    return LayoutPolicy("shop", min_count=min_count, strict=True, start=0, reserved=1, kept_shift=0,
                        fallback_shift=0, missing_values=("", "nan", "None", "0"))


@dataclass(frozen=True)
class DatasetSpec:
    """What a user declares to run a table through load, encode and save.

    `label_rule` is one of 'display', 'mobile', 'search'; with `label_value`, the label is 1 where the column is
    exactly that text instead. `key` names the columns that are kept as they are. `numeric` fields get fixed ids 1..n and parsed values;
    `categorical` fields are encoded with `policy` (the mobile presence layout by default).
    """

    name: str
    label: str
    categorical: Sequence[str]
    numeric: Sequence[str] = ()
    label_rule: str = "mobile"
    label_value: str | None = None
    key: str | Sequence[str] | None = None
    policy: LayoutPolicy = field(default_factory=mobile_policy)

    @property
    def keys(self) -> list[str]:
        return [self.key] if isinstance(self.key, str) else list(self.key or ())

    def validate(self, columns: Sequence[str]) -> None:
        wanted = [self.label, *self.categorical, *self.numeric, *self.keys]
        missing = [c for c in wanted if c not in columns]
        if missing:
            raise ValueError(f"spec {self.name!r} names columns the table lacks: {missing}")
        if not self.categorical and not self.numeric:
            raise ValueError(f"spec {self.name!r} declares no fields")
        if self.label_rule not in ("display", "mobile", "search"):
            raise ValueError(f"unknown label rule {self.label_rule!r}")
        if len(set(self.categorical) | set(self.numeric)) != len(self.categorical) + len(self.numeric):
            raise ValueError("a field is declared twice")


# Column layouts of the four raw logs.
DISPLAY_NUMERIC = tuple(f"n{i}" for i in range(1, 14))
DISPLAY_CATEGORICAL = tuple(f"c{i}" for i in range(1, 27))
MOBILE_COLUMNS = (
    "id", "click", "hour", "c1", "banner_pos", "site_id", "site_domain", "site_category", "app_id", "app_domain",
    "app_category", "device_id", "device_ip", "device_model", "device_type", "device_conn_type",
    "c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21",
)
MOBILE_FIELDS = tuple(c for c in MOBILE_COLUMNS if c != "click")
SEARCH_FIELDS = tuple(f"c{i}" for i in range(1, 12))
# The 18 shop fields, in the order they are encoded.
SHOP_FIELDS = ("101", "121", "122", "124", "125", "126", "127", "128", "129",
               "205", "206", "207", "216", "508", "509", "702", "853", "301")
