"""formulary: evaluate catalogs of reporting-aggregate formulas with Spark.

A catalog line defines an aggregate as a formula over boxes (cells of a
reporting form), e.g. ``[B.DOMESTIC][BX.KYQ11D]KYLEVEL+0.25*([BX.KYQ03A]-[BX.KYQ04D])``.
The box mapping gives each box the dimension values it selects, and the
positions table holds the reported facts.  Every job in this package is a
DataFrame plan: equations are rows, boxes are joined to facts, and the whole
catalog is evaluated in one distributed query.
"""

__version__ = "0.1.0"
