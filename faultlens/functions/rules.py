"""Scenario naming rules: which fault a scenario name encodes and when that fault is observable.

A scenario name is the stem of the run's source file. Its prefix names the injected fault; the
rules below turn it into the three labels of a row (detection, isolation, diagnosis). Rules are
data, compiled once into ``when`` chains, so labelling stays a projection in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlens.columns import BASELINE_SCENARIO, FAULT, NORMAL, NORMAL_NEW, NORMAL_OLD

# Detection rules, first match wins: (prefix, rule kind, arguments).
# Kinds: always_fault; coil_power (power column below 50 W is not observable);
# actuator_match (position - 0.02 < command < position + 0.02 is not observable);
# cooling_leak / heating_leak (water flow above (share x nominal) x 1.05 is not observable).
ALWAYS_FAULT_PREFIXES = (
    "FCU_SensorBias_RMTemp",
    "FCU_FilterRestriction",
    "FCU_FanOutletBlockage",
    "FCU_OADMPRLeak",
    "FCU_OABlockage",
    "FCU_Control",
    "FCU_Fouling_Cooling_Airside",
    "FCU_Fouling_Heating_Airside",
)
COIL_POWER_RULES = (
    ("FCU_Fouling_Cooling_Waterside", "P_cooling"),
    ("FCU_Fouling_Heating_Waterside", "P_heating"),
)
COIL_POWER_LIMIT_W = 50.0
ACTUATOR_RULES = (
    ("FCU_VLVStuck_Cooling", "FCU_CVLV", "FCU_CVLV_DM"),
    ("FCU_VLVStuck_Heating", "FCU_HVLV", "FCU_HVLV_DM"),
    ("FCU_OADMPRStuck", "FCU_DMPR", "FCU_DMPR_DM"),
)
ACTUATOR_TOLERANCE = 0.02
# Leak rules: nominal water flow in kg/s of each coil and the leak shares named in the scenario.
COOLING_NOMINAL_FLOW = 0.36
HEATING_NOMINAL_FLOW = 0.066
LEAK_SHARES = (("20", 0.2), ("50", 0.5), ("80", 0.8))
LEAK_MARGIN = 1.05
LEAK_RULES = tuple(
    (f"FCU_VLVLeak_Cooling_{tag}", "cooling_leak", "FCU_CLG_GPM", (share * COOLING_NOMINAL_FLOW) * LEAK_MARGIN)
    for tag, share in LEAK_SHARES
) + tuple(
    (f"FCU_VLVLeak_Heating_{tag}", "heating_leak", "FCU_HTG_GPM", (share * HEATING_NOMINAL_FLOW) * LEAK_MARGIN)
    for tag, share in LEAK_SHARES
)

# Isolation groups by prefix.
ISOLATION_GROUPS = (
    (("FCU_OADMPR", "FCU_OABlockage"), "Fault OAD"),
    (("FCU_VLVLeak_Cooling", "FCU_VLVStuck_Cooling"), "Fault CC"),
    (("FCU_VLVLeak_Heating", "FCU_VLVStuck_Heating"), "Fault HC"),
    (("FCU_SensorBias_RMTemp",), "Fault RM_TEMP bias"),
    (
        ("FCU_FilterRestriction", "FCU_FanOutletBlockage", "FCU_Fouling_Cooling_Airside", "FCU_Fouling_Heating_Airside"),
        "Fault Air Duct system",
    ),
    (("FCU_Fouling_Cooling_Waterside", "FCU_Fouling_Heating_Waterside"), "Fault Piping system"),
    (("FCU_Control",), "Fault Control system"),
)


def _starts(scenario: Column, prefix: str) -> Column:
    return scenario.startswith(prefix)


def _observable_or_fault(not_observable: Column) -> Column:
    # A failed test, also one on a missing operand, means the fault shows.
    return F.when(not_observable, F.lit(NORMAL_NEW)).otherwise(F.lit(FAULT))


def detection_label(scenario: Column = None) -> Column:
    """``Normal old`` for the baseline, ``Normal new`` where the fault cannot be seen, else ``Fault``.

    Reads the row's converted values (kg/s, W, 0-1 positions). Unmatched names give NULL.
    """
    s = F.col("scenario") if scenario is None else scenario
    chain = F.when(s == F.lit(BASELINE_SCENARIO), F.lit(NORMAL_OLD))
    for prefix in ALWAYS_FAULT_PREFIXES:
        chain = chain.when(_starts(s, prefix), F.lit(FAULT))
    for prefix, power in COIL_POWER_RULES:
        chain = chain.when(_starts(s, prefix), _observable_or_fault(F.col(power) < F.lit(COIL_POWER_LIMIT_W)))
    for prefix, position, command in ACTUATOR_RULES:
        pos, cmd = F.col(position), F.col(command)
        inside = (pos - F.lit(ACTUATOR_TOLERANCE) < cmd) & (cmd < pos + F.lit(ACTUATOR_TOLERANCE))
        chain = chain.when(_starts(s, prefix), _observable_or_fault(inside))
    for prefix, _kind, flow, limit in LEAK_RULES:
        chain = chain.when(_starts(s, prefix), _observable_or_fault(F.col(flow) > F.lit(limit)))
    return chain


def rule_kind(scenario: Column = None) -> Column:
    """Kind of detection rule a scenario name matches, or NULL when none does."""
    s = F.col("scenario") if scenario is None else scenario
    chain = F.when(s == F.lit(BASELINE_SCENARIO), F.lit("baseline"))
    for prefix in ALWAYS_FAULT_PREFIXES:
        chain = chain.when(_starts(s, prefix), F.lit("always_fault"))
    for prefix, _ in COIL_POWER_RULES:
        chain = chain.when(_starts(s, prefix), F.lit("coil_power"))
    for prefix, _, _ in ACTUATOR_RULES:
        chain = chain.when(_starts(s, prefix), F.lit("actuator_match"))
    for prefix, kind, _, _ in LEAK_RULES:
        chain = chain.when(_starts(s, prefix), F.lit(kind))
    return chain


def fault_group(scenario: Column = None) -> Column:
    """Component group named by a scenario prefix; ``Normal`` for the baseline; NULL if unmatched."""
    s = F.col("scenario") if scenario is None else scenario
    chain = F.when(s == F.lit(BASELINE_SCENARIO), F.lit(NORMAL))
    for prefixes, group in ISOLATION_GROUPS:
        cond = None
        for p in prefixes:
            cond = _starts(s, p) if cond is None else (cond | _starts(s, p))
        chain = chain.when(cond, F.lit(group))
    return chain


def is_normal_label(label: Column) -> Column:
    return label.isin(NORMAL_OLD, NORMAL_NEW)


def isolation_label(detection: Column, scenario: Column = None) -> Column:
    """Normal labels are kept; any other row, a NULL detection label included, gets its group."""
    return F.when(is_normal_label(detection), detection).otherwise(fault_group(scenario))


def diagnosis_label(detection: Column, scenario: Column = None) -> Column:
    """Normal labels are kept; ``Fault`` becomes the scenario name; NULL stays NULL."""
    s = F.col("scenario") if scenario is None else scenario
    return F.when(is_normal_label(detection), detection).when(detection == F.lit(FAULT), s)


def merge_normal(label: Column) -> Column:
    """``Normal old`` and ``Normal new`` become ``Normal``; every other value is unchanged."""
    return F.when(is_normal_label(label), F.lit(NORMAL)).otherwise(label)
