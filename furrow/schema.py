"""Column names, types and stage projections of the harvest batch table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 stage measures, in table order (fertilizer through biogas).
MEASURES: list[str] = [
    "fertilizer_kg_per_ha",
    "soil_moisture_pct",
    "temperature_c",
    "rainfall_mm",
    "yield_tonnes_per_ha",
    "pest_risk_score",
    "harvest_robot_uptime_pct",
    "storage_temperature_c",
    "humidity_pct",
    "spoilage_rate_pct",
    "predicted_shelf_life_days",
    "storage_days",
    "packaging_speed_units_per_min",
    "defect_rate_pct",
    "machinery_uptime_pct",
    "transport_distance_km",
    "fuel_usage_l_per_100km",
    "delivery_time_hr",
    "spoilage_in_transit_pct",
    "retail_inventory_units",
    "sales_velocity_units_per_day",
    "dynamic_pricing_index",
    "waste_pct",
    "household_waste_kg",
    "recipe_accuracy_pct",
    "satisfaction_score",
    "segregation_accuracy_pct",
    "upcycling_rate_pct",
    "biogas_output_m3",
]

# Full batch schema in table order (without the derived row_seq).
BATCH_FIELDS: list[tuple[str, T.DataType]] = [
    ("batch_id", T.StringType()),
    ("farm_id", T.LongType()),
    ("source_file", T.StringType()),
    ("line_no", T.LongType()),
    ("ingested_at", T.TimestampNTZType()),
    ("fertilizer_kg_per_ha", T.DoubleType()),
    ("soil_moisture_pct", T.DoubleType()),
    ("temperature_c", T.DoubleType()),
    ("rainfall_mm", T.DoubleType()),
    ("yield_tonnes_per_ha", T.DoubleType()),
    ("pest_risk_score", T.DoubleType()),
    ("harvest_robot_uptime_pct", T.DoubleType()),
    ("storage_temperature_c", T.DoubleType()),
    ("humidity_pct", T.DoubleType()),
    ("spoilage_rate_pct", T.DoubleType()),
    ("grading_score", T.StringType()),
    ("predicted_shelf_life_days", T.DoubleType()),
    ("storage_days", T.DoubleType()),
    ("process_type", T.StringType()),
    ("packaging_type", T.StringType()),
    ("packaging_speed_units_per_min", T.DoubleType()),
    ("defect_rate_pct", T.DoubleType()),
    ("machinery_uptime_pct", T.DoubleType()),
    ("transport_mode", T.StringType()),
    ("transport_distance_km", T.DoubleType()),
    ("fuel_usage_l_per_100km", T.DoubleType()),
    ("delivery_time_hr", T.DoubleType()),
    ("delivery_delay_flag", T.IntegerType()),
    ("spoilage_in_transit_pct", T.DoubleType()),
    ("retail_inventory_units", T.DoubleType()),
    ("sales_velocity_units_per_day", T.DoubleType()),
    ("dynamic_pricing_index", T.DoubleType()),
    ("waste_pct", T.DoubleType()),
    ("household_waste_kg", T.DoubleType()),
    ("recipe_accuracy_pct", T.DoubleType()),
    ("satisfaction_score", T.DoubleType()),
    ("waste_type", T.StringType()),
    ("segregation_accuracy_pct", T.DoubleType()),
    ("upcycling_rate_pct", T.DoubleType()),
    ("biogas_output_m3", T.DoubleType()),
    ("min_price", T.DoubleType()),
    ("max_price", T.DoubleType()),
    ("modal_price", T.DoubleType()),
    ("market_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("crop_type", T.StringType()),
    ("farm_location", T.StringType()),
    ("harvest_date", T.TimestampNTZType()),
]

BATCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BATCH_FIELDS])
BATCH_COLUMNS = [n for n, _ in BATCH_FIELDS]
DOUBLE_COLUMNS = [n for n, t in BATCH_FIELDS if isinstance(t, T.DoubleType)]
TEXT_COLUMNS = [n for n, t in BATCH_FIELDS if isinstance(t, T.StringType)]

# Version order of a batch: the latest ingested_at wins, then the greatest file, then line.
VERSION_ORDER = ["ingested_at", "source_file", "line_no"]

# Headers of the farms' CSV exports. Each row: our column, the raw export header, and the
# renamed header that older files carry (the two are equal where a header never changed).
CSV_HEADERS: list[tuple[str, str, str]] = [
    ("fertilizer_kg_per_ha", "Fertilizerkgperha", "Fertilizer_kg_per_ha"),
    ("soil_moisture_pct", "SoilMoisture%", "SoilMoisture_%"),
    ("temperature_c", "TemperatureC", "Temperature_C"),
    ("rainfall_mm", "Rainfallmm", "Rainfall_mm"),
    ("yield_tonnes_per_ha", "Yieldtonnesperha", "Yield_tonnes_per_ha"),
    ("pest_risk_score", "PestRiskScore", "PestRiskScore"),
    ("harvest_robot_uptime_pct", "HarvestRobotUptime%", "HarvestRobotUptime_%"),
    ("storage_temperature_c", "StorageTemperatureC", "StorageTemperature_C"),
    ("humidity_pct", "Humidity%", "Humidity_%"),
    ("spoilage_rate_pct", "SpoilageRate%", "SpoilageRate_%"),
    ("grading_score", "GradingScore", "GradingScore"),
    ("predicted_shelf_life_days", "PredictedShelfLifedays", "PredictedShelfLife_days"),
    ("storage_days", "StorageDays", "StorageDays"),
    ("process_type", "ProcessType", "ProcessType"),
    ("packaging_type", "PackagingType", "PackagingType"),
    ("packaging_speed_units_per_min", "PackagingSpeedunitspermin", "PackagingSpeed_units_per_min"),
    ("defect_rate_pct", "DefectRate%", "DefectRate_%"),
    ("machinery_uptime_pct", "MachineryUptime%", "MachineryUptime_%"),
    ("transport_mode", "TransportMode", "TransportMode"),
    ("transport_distance_km", "TransportDistancekm", "TransportDistance_km"),
    ("fuel_usage_l_per_100km", "FuelUsageLper100km", "FuelUsage_L_per_100km"),
    ("delivery_time_hr", "DeliveryTimehr", "DeliveryTime_hr"),
    ("delivery_delay_flag", "DeliveryDelayFlag", "DeliveryDelayFlag"),
    ("spoilage_in_transit_pct", "SpoilageInTransit%", "SpoilageInTransit_%"),
    ("retail_inventory_units", "RetailInventoryunits", "RetailInventory_units"),
    ("sales_velocity_units_per_day", "SalesVelocityunitsperday", "SalesVelocity_units_per_day"),
    ("dynamic_pricing_index", "DynamicPricingIndex", "DynamicPricingIndex"),
    ("waste_pct", "WastePercentage%", "WastePercentage_%"),
    ("household_waste_kg", "HouseholdWastekg", "HouseholdWaste_kg"),
    ("recipe_accuracy_pct", "RecipeRecommendationAccuracy%", "RecipeRecommendationAccuracy_%"),
    ("satisfaction_score", "SatisfactionScore010", "SatisfactionScore_0_10"),
    ("waste_type", "WasteType", "WasteType"),
    ("segregation_accuracy_pct", "SegregationAccuracy%", "SegregationAccuracy_%"),
    ("upcycling_rate_pct", "UpcyclingRate%", "UpcyclingRate_%"),
    ("biogas_output_m3", "BiogasOutputm3", "BiogasOutput_m3"),
    ("min_price", "minprice", "minprice"),
    ("max_price", "maxprice", "maxprice"),
    ("modal_price", "modalprice", "modalprice"),
    ("market_name", "marketname", "marketname"),
    ("latitude", "latitude", "latitude"),
    ("longitude", "longitude", "longitude"),
    ("batch_id", "BatchID", "BatchID"),
    ("crop_type", "CropType", "CropType"),
    ("farm_location", "FarmLocation", "FarmLocation"),
    ("harvest_date", "HarvestDate", "HarvestDate"),
]

# Stage projections: the columns each dashboard stage shows, in display order.
STAGE_COLUMNS: dict[str, list[str]] = {
    "production": [
        "batch_id", "crop_type", "farm_location", "soil_moisture_pct", "temperature_c",
        "rainfall_mm", "fertilizer_kg_per_ha", "yield_tonnes_per_ha", "pest_risk_score",
        "harvest_robot_uptime_pct",
    ],
    "storage": [
        "batch_id", "crop_type", "grading_score", "storage_temperature_c", "humidity_pct",
        "spoilage_rate_pct", "predicted_shelf_life_days", "storage_days",
    ],
    "processing": [
        "batch_id", "process_type", "packaging_type", "packaging_speed_units_per_min",
        "defect_rate_pct", "machinery_uptime_pct",
    ],
    "transportation": [
        "batch_id", "transport_mode", "transport_distance_km", "fuel_usage_l_per_100km",
        "delivery_time_hr", "delivery_delay_flag", "spoilage_in_transit_pct",
    ],
    "retail": [
        "batch_id", "crop_type", "retail_inventory_units", "sales_velocity_units_per_day",
        "dynamic_pricing_index", "waste_pct",
    ],
    "consumption": ["batch_id", "household_waste_kg", "recipe_accuracy_pct", "satisfaction_score"],
    "waste": ["batch_id", "waste_type", "segregation_accuracy_pct", "upcycling_rate_pct", "biogas_output_m3"],
    "overview": ["batch_id", "crop_type", "yield_tonnes_per_ha", "spoilage_rate_pct", "defect_rate_pct", "waste_pct"],
}

# The seven supply-chain sections, in dashboard order.
SECTIONS: list[str] = [
    "production", "storage", "processing", "transportation", "retail", "consumption", "waste",
]


def stage_columns(stage: str) -> list[str]:
    """Columns of a stage; an unknown stage is an error."""
    try:
        return STAGE_COLUMNS[stage]
    except KeyError:
        raise ValueError(f"unknown stage {stage!r}; expected one of {sorted(STAGE_COLUMNS)}") from None


def check_section(section: str) -> str:
    if section not in SECTIONS:
        raise ValueError(f"unknown section {section!r}; expected one of {SECTIONS}")
    return section
