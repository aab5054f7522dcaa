-- Per-column profile of the person microdata.
SELECT 'person_sn' AS column_name, count(*) AS total_rows, count(person_sn) AS non_null, count(DISTINCT person_sn) AS distinct_values, CAST(min(person_sn) AS VARCHAR) AS min_value, CAST(max(person_sn) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'household_sn' AS column_name, count(*) AS total_rows, count(household_sn) AS non_null, count(DISTINCT household_sn) AS distinct_values, CAST(min(household_sn) AS VARCHAR) AS min_value, CAST(max(household_sn) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'year' AS column_name, count(*) AS total_rows, count(year) AS non_null, count(DISTINCT year) AS distinct_values, CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'coun_cd' AS column_name, count(*) AS total_rows, count(coun_cd) AS non_null, count(DISTINCT coun_cd) AS distinct_values, CAST(min(coun_cd) AS VARCHAR) AS min_value, CAST(max(coun_cd) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'addr_city_cd' AS column_name, count(*) AS total_rows, count(addr_city_cd) AS non_null, count(DISTINCT addr_city_cd) AS distinct_values, CAST(min(addr_city_cd) AS VARCHAR) AS min_value, CAST(max(addr_city_cd) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'addr_village_cd' AS column_name, count(*) AS total_rows, count(addr_village_cd) AS non_null, count(DISTINCT addr_village_cd) AS distinct_values, CAST(min(addr_village_cd) AS VARCHAR) AS min_value, CAST(max(addr_village_cd) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'gender_cd' AS column_name, count(*) AS total_rows, count(gender_cd) AS non_null, count(DISTINCT gender_cd) AS distinct_values, CAST(min(gender_cd) AS VARCHAR) AS min_value, CAST(max(gender_cd) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'birthday_date' AS column_name, count(*) AS total_rows, count(birthday_date) AS non_null, count(DISTINCT birthday_date) AS distinct_values, CAST(min(birthday_date) AS VARCHAR) AS min_value, CAST(max(birthday_date) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'marriage_cd' AS column_name, count(*) AS total_rows, count(marriage_cd) AS non_null, count(DISTINCT marriage_cd) AS distinct_values, CAST(min(marriage_cd) AS VARCHAR) AS min_value, CAST(max(marriage_cd) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'education_cd' AS column_name, count(*) AS total_rows, count(education_cd) AS non_null, count(DISTINCT education_cd) AS distinct_values, CAST(min(education_cd) AS VARCHAR) AS min_value, CAST(max(education_cd) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'living_type_cd' AS column_name, count(*) AS total_rows, count(living_type_cd) AS non_null, count(DISTINCT living_type_cd) AS distinct_values, CAST(min(living_type_cd) AS VARCHAR) AS min_value, CAST(max(living_type_cd) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'household_type_cd' AS column_name, count(*) AS total_rows, count(household_type_cd) AS non_null, count(DISTINCT household_type_cd) AS distinct_values, CAST(min(household_type_cd) AS VARCHAR) AS min_value, CAST(max(household_type_cd) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'new_disability_category' AS column_name, count(*) AS total_rows, count(new_disability_category) AS non_null, count(DISTINCT new_disability_category) AS distinct_values, CAST(min(new_disability_category) AS VARCHAR) AS min_value, CAST(max(new_disability_category) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'low_type_cd' AS column_name, count(*) AS total_rows, count(low_type_cd) AS non_null, count(DISTINCT low_type_cd) AS distinct_values, CAST(min(low_type_cd) AS VARCHAR) AS min_value, CAST(max(low_type_cd) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'having_house_type_cd' AS column_name, count(*) AS total_rows, count(having_house_type_cd) AS non_null, count(DISTINCT having_house_type_cd) AS distinct_values, CAST(min(having_house_type_cd) AS VARCHAR) AS min_value, CAST(max(having_house_type_cd) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'first_child_birthday' AS column_name, count(*) AS total_rows, count(first_child_birthday) AS non_null, count(DISTINCT first_child_birthday) AS distinct_values, CAST(min(first_child_birthday) AS VARCHAR) AS min_value, CAST(max(first_child_birthday) AS VARCHAR) AS max_value FROM simulation
UNION ALL
SELECT 'child_cnt' AS column_name, count(*) AS total_rows, count(child_cnt) AS non_null, count(DISTINCT child_cnt) AS distinct_values, CAST(min(child_cnt) AS VARCHAR) AS min_value, CAST(max(child_cnt) AS VARCHAR) AS max_value FROM simulation
