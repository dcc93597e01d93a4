"""Study constants that steer a migration.

Operators hold no study names; they take a :class:`Profile`. ``study_profile()``
is the preset for moving the memory-clinic visit forms from version 3 to
version 4.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Forms whose header fields are copied per form, as (letter, numbers).
HEADER_FORMS = ("a1", "a2", "a3", "a4", "a5", "b1", "b4", "b5", "b6", "b7", "b8", "b9", "c2", "d1", "d2")

# Form codes that occur in workbook file names.
FORM_CODES = ("A1", "A2", "A3", "A4", "A5_D2", "B1", "B4", "B5", "B6", "B7", "B8", "B9", "C2", "D1a_D1b")

# Repeating groups: prefix -> number of slots; stems each slot carries.
REPEATING_GROUPS = {"sib": 20, "kid": 15}
REPEATING_STEMS = ("yob", "agd", "pdx", "ago", "moe")

# Event-age targets and the gate column that must be set for them.
GATES = {
    "hrtattage": "cvhatt",
    "strokage": "cbstroke",
    "pdage": "pd",
    "lasttbi": "tbi",
    "pdothrage": "pdothr",
    "tiaage": "cbtia",
}

# Consistency columns whose missing values become 0.
DEFAULTS = {name: 0 for name in ("csfad", "taupet", "cdommem", "mci", "cdomattn", "cdomexec", "cdomlang", "cdomvisu")}

# Texts that mean "no value" when they are a whole value.
MISSING_TOKENS = ("NA", "<NA>", "None", "NULL", "null", "nan", "NaN")


def header_aliases(forms=HEADER_FORMS) -> dict[str, str]:
    """Per-form header names of the target version -> physical record columns."""
    out: dict[str, str] = {}
    for f in forms:
        out[f"ptid__{f}"] = "adc_sub_id"
        out[f"formver__{f}"] = "form_ver_num"
        out[f"adcid__{f}"] = "adc_cntr_id"
        out[f"visitnum__{f}"] = f"{f}_visit_day"
        out[f"initials__{f}"] = f"{f}_ex_ini"
    return out


def repeating_templates(groups=REPEATING_GROUPS, stems=REPEATING_STEMS) -> dict[str, int]:
    """Template names such as ``sib###pdx`` -> number of slots."""
    return {f"{g}###{s}": n for g, n in groups.items() for s in stems}


def padded_columns(groups=REPEATING_GROUPS) -> tuple[str, ...]:
    """Diagnosis columns printed as three-digit codes."""
    cols = ["momprdx", "dadprdx"]
    for g, n in groups.items():
        cols += [f"{g}{i}pdx" for i in range(1, n + 1)]
    return tuple(cols)


def cascades(groups=REPEATING_GROUPS) -> dict[str, tuple[str, ...]]:
    """Trigger column -> dependent columns cleared where the trigger is missing."""
    out = {"mometpr": ("mommeval", "momageo"), "dadetpr": ("dadmeval", "dadageo")}
    for g, n in groups.items():
        for i in range(1, n + 1):
            out[f"{g}{i}etpr"] = (f"{g}{i}meval", f"{g}{i}ago")
    return out


@dataclass(frozen=True)
class Profile:
    aliases: dict = field(default_factory=dict)
    padded: tuple = ()
    pad_width: int = 3
    templates: dict = field(default_factory=dict)
    strict_suffixes: tuple = ()
    gates: dict = field(default_factory=dict)
    sentinel: tuple = (9999, 999)
    fallback_exclude: dict = field(default_factory=dict)
    fallback_override: dict = field(default_factory=dict)
    no_set_suffixes: tuple = ()
    no_passthrough: tuple = ()
    date_suffix: str = "_form_dt"
    cascades: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)
    missing_tokens: tuple = MISSING_TOKENS
    forms: tuple = ()


def study_profile() -> Profile:
    """The preset for the memory-clinic visit forms."""
    return Profile(
        aliases=header_aliases(),
        padded=padded_columns(),
        templates=repeating_templates(),
        strict_suffixes=("tpr",),
        gates=dict(GATES),
        # target -> fallback values that are never taken
        fallback_exclude={"diabtype": (0,)},
        # target -> (codes recoded everywhere, codes recoded only when the fallback supplied them)
        fallback_override={"diabetes": ({"3": "1"}, {"2": "1"})},
        no_set_suffixes=("sec", "ter"),
        no_passthrough=("cancer",),
        cascades=cascades(),
        defaults=dict(DEFAULTS),
        forms=FORM_CODES,
    )
