"""Jobs over a CDM location: cohort definitions and presets, the cohort builder, the study
runner, and the query jobs that take (spark, cdm_location) and return a DataFrame."""
