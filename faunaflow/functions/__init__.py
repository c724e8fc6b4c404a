"""Column expressions: JSON repair and parsing helpers, text cleaning,
timestamps, the Lambert-93 projection, value typing and list renderings.

All of them are built from native Spark functions (including higher-order
functions), so they run inside the JVM without Python workers.
"""
