WITH s AS (
  SELECT scenario, COUNT(DISTINCT run_id) AS runs, COUNT(DISTINCT (run_id, seq)) AS rows FROM fcu_raw_readings GROUP BY scenario
)
SELECT scenario, CASE WHEN scenario = 'FCU_FaultFree' THEN 'Normal'
  WHEN starts_with(scenario, 'FCU_OADMPR') OR starts_with(scenario, 'FCU_OABlockage') THEN 'Fault OAD'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Cooling') OR starts_with(scenario, 'FCU_VLVStuck_Cooling') THEN 'Fault CC'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Heating') OR starts_with(scenario, 'FCU_VLVStuck_Heating') THEN 'Fault HC'
  WHEN starts_with(scenario, 'FCU_SensorBias_RMTemp') THEN 'Fault RM_TEMP bias'
  WHEN starts_with(scenario, 'FCU_FilterRestriction') OR starts_with(scenario, 'FCU_FanOutletBlockage') OR starts_with(scenario, 'FCU_Fouling_Cooling_Airside') OR starts_with(scenario, 'FCU_Fouling_Heating_Airside') THEN 'Fault Air Duct system'
  WHEN starts_with(scenario, 'FCU_Fouling_Cooling_Waterside') OR starts_with(scenario, 'FCU_Fouling_Heating_Waterside') THEN 'Fault Piping system'
  WHEN starts_with(scenario, 'FCU_Control') THEN 'Fault Control system'
END AS "group", CASE WHEN scenario = 'FCU_FaultFree' THEN 'baseline'
  WHEN starts_with(scenario, 'FCU_SensorBias_RMTemp') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_FilterRestriction') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_FanOutletBlockage') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_OADMPRLeak') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_OABlockage') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_Control') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_Fouling_Cooling_Airside') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_Fouling_Heating_Airside') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_Fouling_Cooling_Waterside') THEN 'coil_power'
  WHEN starts_with(scenario, 'FCU_Fouling_Heating_Waterside') THEN 'coil_power'
  WHEN starts_with(scenario, 'FCU_VLVStuck_Cooling') THEN 'actuator_match'
  WHEN starts_with(scenario, 'FCU_VLVStuck_Heating') THEN 'actuator_match'
  WHEN starts_with(scenario, 'FCU_OADMPRStuck') THEN 'actuator_match'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Cooling_20') THEN 'cooling_leak'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Cooling_50') THEN 'cooling_leak'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Cooling_80') THEN 'cooling_leak'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Heating_20') THEN 'heating_leak'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Heating_50') THEN 'heating_leak'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Heating_80') THEN 'heating_leak'
END AS rule, (CASE WHEN scenario = 'FCU_FaultFree' THEN 'baseline'
  WHEN starts_with(scenario, 'FCU_SensorBias_RMTemp') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_FilterRestriction') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_FanOutletBlockage') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_OADMPRLeak') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_OABlockage') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_Control') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_Fouling_Cooling_Airside') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_Fouling_Heating_Airside') THEN 'always_fault'
  WHEN starts_with(scenario, 'FCU_Fouling_Cooling_Waterside') THEN 'coil_power'
  WHEN starts_with(scenario, 'FCU_Fouling_Heating_Waterside') THEN 'coil_power'
  WHEN starts_with(scenario, 'FCU_VLVStuck_Cooling') THEN 'actuator_match'
  WHEN starts_with(scenario, 'FCU_VLVStuck_Heating') THEN 'actuator_match'
  WHEN starts_with(scenario, 'FCU_OADMPRStuck') THEN 'actuator_match'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Cooling_20') THEN 'cooling_leak'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Cooling_50') THEN 'cooling_leak'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Cooling_80') THEN 'cooling_leak'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Heating_20') THEN 'heating_leak'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Heating_50') THEN 'heating_leak'
  WHEN starts_with(scenario, 'FCU_VLVLeak_Heating_80') THEN 'heating_leak'
END) IS NOT NULL AS matched, runs, rows
FROM s
