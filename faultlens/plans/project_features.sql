WITH prep AS (SELECT DISTINCT * FROM fcu_prepared_readings)
SELECT run_id, seq, RM_TEMP, RMCLGSPT, RMHTGSPT, FCU_MAT, FCU_RAT, FCU_DAT, FCU_OAT, FCU_DA_CFM, FCU_OA_CFM, P_cooling, P_heating, FCU_WAT, FCU_SPD, FCU_CVLV_DM, FCU_HVLV_DM, FCU_DMPR_DM, FCU_CVLV, FCU_HVLV, FCU_DMPR, label_diagnosis AS label FROM prep
