"""Sink table names for the standard e-commerce dimensions."""

USERS = "dim_user_info"
ARTICLES = "dim_sku_info"
PRODUCTS = "dim_spu_info"
BRANDS = "dim_brand_info"
CATEGORIES = "dim_category_info"
PROVINCES = "dim_province_info"
DICTIONARY = "dim_code_dict"
