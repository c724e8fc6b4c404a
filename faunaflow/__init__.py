"""faunaflow: a Spark warehouse loader for paginated wildlife-observation JSON exports.

It reads landed API pages, repairs and flattens them, infers and evolves
dimension schemas, purges repeated keys, projects coordinates to Lambert-93,
audits each load and publishes views joining sightings to species and places.
"""

__version__ = "0.1.0"
