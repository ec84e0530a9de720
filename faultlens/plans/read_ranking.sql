SELECT DISTINCT label, exp_weight FROM saved_rankings WHERE season = 'winter'
