"""Fold a formula's symbols into its value with Spark higher-order functions.

The formula arrives as an array of symbols in text order, box terms already
replaced by their values.  ``F.aggregate`` walks it once with a stack of open
groups; each stack frame keeps the sum of finished products, the running
product, the sign of that product, the pending ``*``/``/`` and whether the
product has a factor yet.  A closing parenthesis folds the innermost group
into one value and multiplies it into the enclosing product, so innermost
groups are reduced first, ``*`` and ``/`` bind before ``+`` and ``-``, and
both run left to right.  Division by zero gives NULL, which then carries
through to the result.  Everything stays a JVM expression: no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_TYPE = "struct<s:double,p:double,sg:double,op:string,has:boolean>"
STACK_TYPE = f"array<{FRAME_TYPE}>"
# Element type of the input array: a symbol and, for a value, its number.
SYMBOL_TYPE = "struct<symbol:string,value:double>"


def _frame(s: Column, p: Column, sg: Column, op: Column, has: Column) -> Column:
    return F.struct(s.alias("s"), p.alias("p"), sg.alias("sg"), op.alias("op"), has.alias("has"))


def _open_frame() -> Column:
    return _frame(F.lit(0.0), F.lit(1.0), F.lit(1.0), F.lit("*"), F.lit(False))


def _times(frame: Column, value: Column) -> Column:
    """Multiply (or divide) ``value`` into the frame's running product."""
    p = F.when(frame["op"] == "/", F.try_divide(frame["p"], value)).otherwise(frame["p"] * value)
    return _frame(frame["s"], p, frame["sg"], F.lit("*"), F.lit(True))


def _closed(frame: Column) -> Column:
    """Value of a frame: finished products plus the signed running product."""
    return frame["s"] + frame["sg"] * frame["p"]


def _step(stack: Column, sym: Column) -> Column:
    n = F.size(stack)
    top = F.element_at(stack, -1)
    below_top = F.slice(stack, 1, n - 1)
    symbol = sym["symbol"]
    sign = F.when(symbol == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    # + or - after a factor ends the product; anywhere else it is a sign of the next operand.
    additive = F.when(
        top["has"], _frame(_closed(top), F.lit(1.0), sign, F.lit("*"), F.lit(False))
    ).otherwise(_frame(top["s"], top["p"], top["sg"] * sign, top["op"], F.lit(False)))
    closing = F.concat(
        F.slice(stack, 1, n - 2), F.array(_times(F.element_at(stack, -2), _closed(top)))
    )
    out = (
        F.when(symbol == "v", F.concat(below_top, F.array(_times(top, sym["value"]))))
        .when(symbol.isin("+", "-"), F.concat(below_top, F.array(additive)))
        .when(symbol.isin("*", "/"),
              F.concat(below_top, F.array(_frame(top["s"], top["p"], top["sg"], symbol, F.lit(False)))))
        .when(symbol == "(", F.concat(stack, F.array(_open_frame())))
        .otherwise(closing)
    )
    return out.cast(STACK_TYPE)


def fold_formula(symbols: Column) -> Column:
    """Value of a formula given as ``array<struct<symbol, value>>`` in text order.

    ``symbol`` is ``v`` for a value (number or box value in ``value``), or
    one of ``+ - * / ( )``.  The symbols must form a well-built formula.
    """
    start = F.array(_open_frame()).cast(STACK_TYPE)
    return F.aggregate(symbols, start, _step, lambda stack: _closed(F.element_at(stack, 1)))
