"""cohortlens: patient cohorts and clinical-note treatment labels on Spark.

The library works on tables in the shape of the public OMOP Common Data Model. It resolves
concept sets against a vocabulary, builds cohorts from time-windowed criteria, merges
intervals into eras, selects each cohort's notes, extracts or loads treatment mentions and
rolls them up into one label per patient. Operators are DataFrame-to-DataFrame functions;
Spark actions run in the sinks of :mod:`cohortlens.sources.sinks`, in checkpoints between study
steps and in bounded size checks that guard broadcasts.
"""

__version__ = "0.1.0"
