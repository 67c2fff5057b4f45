"""The three landing layouts: table name, header token and field names."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LineLayout:
    """Position-based layout of one kind of landed CSV file.

    ``table`` is the landing table name, ``header`` the lower-cased first
    header field that marks a header copy, and ``fields`` the output names of
    the fields by position.
    """

    table: str
    header: str
    fields: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.fields)

    def position(self, name: str) -> int:
        return self.fields.index(name)


# Fuel-economy survey: MPG,CYLINDERS,DISPLACEMENT,HORSEPOWER,WEIGHT,ACCELERATION,MODELYEAR,NAME
CARS = LineLayout(
    table="mpg_lines",
    header="mpg",
    fields=("mpg", "cylinders", "displacement", "horsepower", "weight",
            "acceleration", "modelyear", "name"),
)

# Bank marketing contacts, 17 fields; "default" is renamed in_default.
CLIENTS = LineLayout(
    table="bank_lines",
    header="age",
    fields=("age", "job", "marital", "education", "in_default", "balance",
            "housing", "loan", "contact", "day", "month", "duration",
            "campaign", "pdays", "previous", "poutcome", "y"),
)

# Car price list: MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE
PRICES = LineLayout(
    table="price_lines",
    header="make",
    fields=("make", "fuel_type", "aspiration", "doors", "body", "drive",
            "cylinders", "hp", "rpm", "mpg_city", "mpg_hwy", "price"),
)

LAYOUTS = {layout.table: layout for layout in (CARS, CLIENTS, PRICES)}
