"""Head-to-head fantasy league analytics as Spark DataFrame jobs.

``huddle.operators`` holds pure DataFrame-to-DataFrame functions keyed by
league-season; ``huddle.plans`` composes them into jobs over a data folder;
``huddle.sources`` reads and writes the saved tables; ``huddle.streaming``
keeps results and standings current as snapshots arrive.
"""
