"""Column names and column groups of the fan-coil telemetry tables."""

RUN = "run_id"
SEQ = "seq"
SCENARIO = "scenario"
KEYS = (RUN, SEQ)

BASELINE_SCENARIO = "FCU_FaultFree"
NORMAL = "Normal"
NORMAL_OLD = "Normal old"
NORMAL_NEW = "Normal new"
FAULT = "Fault"

# The 24 sensor columns of a reading, in table order.
SENSORS = (
    "fcu_mode",
    "RM_TEMP", "RMCLGSPT", "RMHTGSPT",
    "FCU_MAT", "FCU_DAT", "FCU_RAT", "FCU_OAT",
    "FCU_CLG_EWT", "FCU_CLG_RWT", "FCU_HTG_EWT", "FCU_HTG_RWT",
    "FCU_CLG_GPM", "FCU_HTG_GPM",
    "FCU_DA_CFM", "FCU_OA_CFM",
    "FCU_SPD", "FCU_WAT",
    "FCU_CVLV_DM", "FCU_HVLV_DM", "FCU_DMPR_DM",
    "FCU_CVLV", "FCU_HVLV", "FCU_DMPR",
)

# Unit groups converted by the preparation step (raw unit -> prepared unit).
TEMPERATURES = (
    "RM_TEMP", "RMCLGSPT", "RMHTGSPT", "FCU_MAT", "FCU_DAT", "FCU_RAT", "FCU_OAT",
    "FCU_CLG_EWT", "FCU_CLG_RWT", "FCU_HTG_EWT", "FCU_HTG_RWT",
)
WATER_FLOWS = ("FCU_CLG_GPM", "FCU_HTG_GPM")
AIR_FLOWS = ("FCU_DA_CFM", "FCU_OA_CFM")
FAN_SPEEDS = ("FCU_SPD",)
CONVERTED = TEMPERATURES + WATER_FLOWS + AIR_FLOWS + FAN_SPEEDS

# Roles used by the rules.
ROOM = "RM_TEMP"
COOLING_SP = "RMCLGSPT"
HEATING_SP = "RMHTGSPT"
CONTROL_MODE = "fcu_mode"
FAN_POWER = "FCU_WAT"
DISCHARGE_FLOW = "FCU_DA_CFM"
OUTDOOR_FLOW = "FCU_OA_CFM"
P_COOLING = "P_cooling"
P_HEATING = "P_heating"
COMMANDS = ("FCU_CVLV_DM", "FCU_HVLV_DM", "FCU_DMPR_DM")
SLOPE_NAMES = ("slope_cooling", "slope_heating", "slope_damper_out")

LABEL_COLUMNS = ("label_detection", "label_isolation", "label_diagnosis")

# The 19 candidate features of the diagnosis classifier, in order.
FEATURES = (
    "RM_TEMP", "RMCLGSPT", "RMHTGSPT", "FCU_MAT", "FCU_RAT", "FCU_DAT", "FCU_OAT",
    "FCU_DA_CFM", "FCU_OA_CFM", "P_cooling", "P_heating", "FCU_WAT", "FCU_SPD",
    "FCU_CVLV_DM", "FCU_HVLV_DM", "FCU_DMPR_DM", "FCU_CVLV", "FCU_HVLV", "FCU_DMPR",
)

# Classifier seasons (months) and the KPI month that stands for each season.
SEASON_MONTHS = {"winter": (11, 12, 1, 2), "summer": (6, 7, 8, 9)}
KPI_MONTH = {"winter": 1, "summer": 7}

# Impact criteria, in order, with the KPI column each one is computed from.
CRITERIA = ("heating", "cooling", "fan", "comfort", "iaq")
KPI_OF_CRITERION = {
    "heating": "heating_kwh",
    "cooling": "cooling_kwh",
    "fan": "fan_wh",
    "comfort": "comfort_dt",
    "iaq": "iaq_ratio",
}
KPIS = tuple(KPI_OF_CRITERION[c] for c in CRITERIA)
