-- Equivalent SQL (DuckDB): wide CSV data rows as 44 text columns.
WITH raw AS (
    SELECT file, "offset", list_transform(string_split(array_to_string(list_transform(string_split(line, '"'),
               lambda s, i: CASE WHEN (len(string_split(line, '"')) - i) % 2 = 0 THEN s ELSE replace(s, ',', chr(1)) END), '"'), ','),
               lambda x: replace(x, chr(1), ',')) AS f FROM wide_click_csv WHERE "offset" > 0
),
w AS (
    SELECT file, "offset",
        CASE WHEN len(f[1]) >= 2 AND f[1] LIKE '"%"' THEN replace(substr(f[1], 2, len(f[1]) - 2), '""', '"') ELSE f[1] END AS "originalPrice",
        CASE WHEN len(f[2]) >= 2 AND f[2] LIKE '"%"' THEN replace(substr(f[2], 2, len(f[2]) - 2), '""', '"') ELSE f[2] END AS "price",
        CASE WHEN len(f[3]) >= 2 AND f[3] LIKE '"%"' THEN replace(substr(f[3], 2, len(f[3]) - 2), '""', '"') ELSE f[3] END AS "reviewCount",
        CASE WHEN len(f[4]) >= 2 AND f[4] LIKE '"%"' THEN replace(substr(f[4], 2, len(f[4]) - 2), '""', '"') ELSE f[4] END AS "position",
        CASE WHEN len(f[5]) >= 2 AND f[5] LIKE '"%"' THEN replace(substr(f[5], 2, len(f[5]) - 2), '""', '"') ELSE f[5] END AS "trackerId",
        CASE WHEN len(f[6]) >= 2 AND f[6] LIKE '"%"' THEN replace(substr(f[6], 2, len(f[6]) - 2), '""', '"') ELSE f[6] END AS "platform",
        CASE WHEN len(f[7]) >= 2 AND f[7] LIKE '"%"' THEN replace(substr(f[7], 2, len(f[7]) - 2), '""', '"') ELSE f[7] END AS "pageType",
        CASE WHEN len(f[8]) >= 2 AND f[8] LIKE '"%"' THEN replace(substr(f[8], 2, len(f[8]) - 2), '""', '"') ELSE f[8] END AS "searchKeyword",
        CASE WHEN len(f[9]) >= 2 AND f[9] LIKE '"%"' THEN replace(substr(f[9], 2, len(f[9]) - 2), '""', '"') ELSE f[9] END AS "activeProductCategory",
        CASE WHEN len(f[10]) >= 2 AND f[10] LIKE '"%"' THEN replace(substr(f[10], 2, len(f[10]) - 2), '""', '"') ELSE f[10] END AS "activeSellerCategory",
        CASE WHEN len(f[11]) >= 2 AND f[11] LIKE '"%"' THEN replace(substr(f[11], 2, len(f[11]) - 2), '""', '"') ELSE f[11] END AS "sellerRatingSdPlus",
        CASE WHEN len(f[12]) >= 2 AND f[12] LIKE '"%"' THEN replace(substr(f[12], 2, len(f[12]) - 2), '""', '"') ELSE f[12] END AS "sellerRatingNonSdPlus",
        CASE WHEN len(f[13]) >= 2 AND f[13] LIKE '"%"' THEN replace(substr(f[13], 2, len(f[13]) - 2), '""', '"') ELSE f[13] END AS "supcBrand",
        CASE WHEN len(f[14]) >= 2 AND f[14] LIKE '"%"' THEN replace(substr(f[14], 2, len(f[14]) - 2), '""', '"') ELSE f[14] END AS "supcSdnonsd",
        CASE WHEN len(f[15]) >= 2 AND f[15] LIKE '"%"' THEN replace(substr(f[15], 2, len(f[15]) - 2), '""', '"') ELSE f[15] END AS "supcCreatedTime",
        CASE WHEN len(f[16]) >= 2 AND f[16] LIKE '"%"' THEN replace(substr(f[16], 2, len(f[16]) - 2), '""', '"') ELSE f[16] END AS "accId",
        CASE WHEN len(f[17]) >= 2 AND f[17] LIKE '"%"' THEN replace(substr(f[17], 2, len(f[17]) - 2), '""', '"') ELSE f[17] END AS "adSpaceType",
        CASE WHEN len(f[18]) >= 2 AND f[18] LIKE '"%"' THEN replace(substr(f[18], 2, len(f[18]) - 2), '""', '"') ELSE f[18] END AS "adType",
        CASE WHEN len(f[19]) >= 2 AND f[19] LIKE '"%"' THEN replace(substr(f[19], 2, len(f[19]) - 2), '""', '"') ELSE f[19] END AS "amountSpent",
        CASE WHEN len(f[20]) >= 2 AND f[20] LIKE '"%"' THEN replace(substr(f[20], 2, len(f[20]) - 2), '""', '"') ELSE f[20] END AS "searchCategory",
        CASE WHEN len(f[21]) >= 2 AND f[21] LIKE '"%"' THEN replace(substr(f[21], 2, len(f[21]) - 2), '""', '"') ELSE f[21] END AS "searchRelevancyScore",
        CASE WHEN len(f[22]) >= 2 AND f[22] LIKE '"%"' THEN replace(substr(f[22], 2, len(f[22]) - 2), '""', '"') ELSE f[22] END AS "adSpaceId",
        CASE WHEN len(f[23]) >= 2 AND f[23] LIKE '"%"' THEN replace(substr(f[23], 2, len(f[23]) - 2), '""', '"') ELSE f[23] END AS "supcCat",
        CASE WHEN len(f[24]) >= 2 AND f[24] LIKE '"%"' THEN replace(substr(f[24], 2, len(f[24]) - 2), '""', '"') ELSE f[24] END AS "pageCategory",
        CASE WHEN len(f[25]) >= 2 AND f[25] LIKE '"%"' THEN replace(substr(f[25], 2, len(f[25]) - 2), '""', '"') ELSE f[25] END AS "keyUserDeviceId",
        CASE WHEN len(f[26]) >= 2 AND f[26] LIKE '"%"' THEN replace(substr(f[26], 2, len(f[26]) - 2), '""', '"') ELSE f[26] END AS "wiRatingCount",
        CASE WHEN len(f[27]) >= 2 AND f[27] LIKE '"%"' THEN replace(substr(f[27], 2, len(f[27]) - 2), '""', '"') ELSE f[27] END AS "itemPogId",
        CASE WHEN len(f[28]) >= 2 AND f[28] LIKE '"%"' THEN replace(substr(f[28], 2, len(f[28]) - 2), '""', '"') ELSE f[28] END AS "wpPercentageOff",
        CASE WHEN len(f[29]) >= 2 AND f[29] LIKE '"%"' THEN replace(substr(f[29], 2, len(f[29]) - 2), '""', '"') ELSE f[29] END AS "eventKey",
        CASE WHEN len(f[30]) >= 2 AND f[30] LIKE '"%"' THEN replace(substr(f[30], 2, len(f[30]) - 2), '""', '"') ELSE f[30] END AS "pogId",
        CASE WHEN len(f[31]) >= 2 AND f[31] LIKE '"%"' THEN replace(substr(f[31], 2, len(f[31]) - 2), '""', '"') ELSE f[31] END AS "displayName",
        CASE WHEN len(f[32]) >= 2 AND f[32] LIKE '"%"' THEN replace(substr(f[32], 2, len(f[32]) - 2), '""', '"') ELSE f[32] END AS "rating",
        CASE WHEN len(f[33]) >= 2 AND f[33] LIKE '"%"' THEN replace(substr(f[33], 2, len(f[33]) - 2), '""', '"') ELSE f[33] END AS "ratingCount",
        CASE WHEN len(f[34]) >= 2 AND f[34] LIKE '"%"' THEN replace(substr(f[34], 2, len(f[34]) - 2), '""', '"') ELSE f[34] END AS "sellerCode",
        CASE WHEN len(f[35]) >= 2 AND f[35] LIKE '"%"' THEN replace(substr(f[35], 2, len(f[35]) - 2), '""', '"') ELSE f[35] END AS "dpDay",
        CASE WHEN len(f[36]) >= 2 AND f[36] LIKE '"%"' THEN replace(substr(f[36], 2, len(f[36]) - 2), '""', '"') ELSE f[36] END AS "dpHour",
        CASE WHEN len(f[37]) >= 2 AND f[37] LIKE '"%"' THEN replace(substr(f[37], 2, len(f[37]) - 2), '""', '"') ELSE f[37] END AS "osVersion",
        CASE WHEN len(f[38]) >= 2 AND f[38] LIKE '"%"' THEN replace(substr(f[38], 2, len(f[38]) - 2), '""', '"') ELSE f[38] END AS "platformType",
        CASE WHEN len(f[39]) >= 2 AND f[39] LIKE '"%"' THEN replace(substr(f[39], 2, len(f[39]) - 2), '""', '"') ELSE f[39] END AS "browserDetails",
        CASE WHEN len(f[40]) >= 2 AND f[40] LIKE '"%"' THEN replace(substr(f[40], 2, len(f[40]) - 2), '""', '"') ELSE f[40] END AS "email",
        CASE WHEN len(f[41]) >= 2 AND f[41] LIKE '"%"' THEN replace(substr(f[41], 2, len(f[41]) - 2), '""', '"') ELSE f[41] END AS "pincode",
        CASE WHEN len(f[42]) >= 2 AND f[42] LIKE '"%"' THEN replace(substr(f[42], 2, len(f[42]) - 2), '""', '"') ELSE f[42] END AS "guid",
        CASE WHEN len(f[43]) >= 2 AND f[43] LIKE '"%"' THEN replace(substr(f[43], 2, len(f[43]) - 2), '""', '"') ELSE f[43] END AS "widgetId",
        CASE WHEN len(f[44]) >= 2 AND f[44] LIKE '"%"' THEN replace(substr(f[44], 2, len(f[44]) - 2), '""', '"') ELSE f[44] END AS "clicked"
    FROM raw
),
k AS (
    SELECT *, CASE WHEN lower(coalesce(clicked, '')) IN ('', 'null') THEN 0 ELSE 1 END AS label
    FROM w WHERE lower(regexp_replace(platform, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) IN ('slp', 'clp', 'pdp', '101', '102', '103', '104', '105') AND lower(regexp_replace("pageType", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) IN ('slp', 'clp', 'pdp', '101', '102', '103', '104', '105')
)
SELECT * FROM w
