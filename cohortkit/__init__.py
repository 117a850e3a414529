"""cohortkit: clinical cancer-registry data work as Spark jobs.

The package lands notes, lab results and pathology reports, turns model replies
into registry fields, keeps patient history as a type 2 slowly changing
dimension, builds diagnosis, encounter and cohort marts, checks their quality
and answers cohort questions.  Every operator is a DataFrame or Structured
Streaming job.

Subpackages:

* ``functions``  column expressions (reply cleaning, lab value typing, name rules)
* ``sources``    readers, loaders and table storage
* ``operators``  DataFrame to DataFrame transformations
* ``plans``      end-to-end jobs that read a folder of tables
* ``streaming``  restartable streaming jobs
"""

__version__ = "0.1.0"
