with e as (
  select coalesce(bool_and(sku is not distinct from inventory_id), true) as e_0, coalesce(bool_and(sku is not distinct from manufacturer), true) as e_1, coalesce(bool_and(sku is not distinct from brand), true) as e_2, coalesce(bool_and(sku is not distinct from model_family), true) as e_3, coalesce(bool_and(sku is not distinct from ext_model_family), true) as e_4, coalesce(bool_and(sku is not distinct from line), true) as e_5, coalesce(bool_and(sku is not distinct from technology), true) as e_6, coalesce(bool_and(sku is not distinct from platforms), true) as e_7, coalesce(bool_and(sku is not distinct from functional_status), true) as e_8, coalesce(bool_and(sku is not distinct from condition), true) as e_9, coalesce(bool_and(sku is not distinct from ext_grade), true) as e_10, coalesce(bool_and(sku is not distinct from color), true) as e_11, coalesce(bool_and(sku is not distinct from ext_color), true) as e_12, coalesce(bool_and(sku is not distinct from memory_size), true) as e_13, coalesce(bool_and(sku is not distinct from ext_memory_size), true) as e_14, coalesce(bool_and(sku is not distinct from business_unit), true) as e_15, coalesce(bool_and(sku is not distinct from source_channel), true) as e_16, coalesce(bool_and(sku is not distinct from gp), true) as e_17, coalesce(bool_and(inventory_id is not distinct from manufacturer), true) as e_18, coalesce(bool_and(inventory_id is not distinct from brand), true) as e_19, coalesce(bool_and(inventory_id is not distinct from model_family), true) as e_20, coalesce(bool_and(inventory_id is not distinct from ext_model_family), true) as e_21, coalesce(bool_and(inventory_id is not distinct from line), true) as e_22, coalesce(bool_and(inventory_id is not distinct from technology), true) as e_23, coalesce(bool_and(inventory_id is not distinct from platforms), true) as e_24, coalesce(bool_and(inventory_id is not distinct from functional_status), true) as e_25, coalesce(bool_and(inventory_id is not distinct from condition), true) as e_26, coalesce(bool_and(inventory_id is not distinct from ext_grade), true) as e_27, coalesce(bool_and(inventory_id is not distinct from color), true) as e_28, coalesce(bool_and(inventory_id is not distinct from ext_color), true) as e_29, coalesce(bool_and(inventory_id is not distinct from memory_size), true) as e_30, coalesce(bool_and(inventory_id is not distinct from ext_memory_size), true) as e_31, coalesce(bool_and(inventory_id is not distinct from business_unit), true) as e_32, coalesce(bool_and(inventory_id is not distinct from source_channel), true) as e_33, coalesce(bool_and(inventory_id is not distinct from gp), true) as e_34, coalesce(bool_and(manufacturer is not distinct from brand), true) as e_35, coalesce(bool_and(manufacturer is not distinct from model_family), true) as e_36, coalesce(bool_and(manufacturer is not distinct from ext_model_family), true) as e_37, coalesce(bool_and(manufacturer is not distinct from line), true) as e_38, coalesce(bool_and(manufacturer is not distinct from technology), true) as e_39, coalesce(bool_and(manufacturer is not distinct from platforms), true) as e_40, coalesce(bool_and(manufacturer is not distinct from functional_status), true) as e_41, coalesce(bool_and(manufacturer is not distinct from condition), true) as e_42, coalesce(bool_and(manufacturer is not distinct from ext_grade), true) as e_43, coalesce(bool_and(manufacturer is not distinct from color), true) as e_44, coalesce(bool_and(manufacturer is not distinct from ext_color), true) as e_45, coalesce(bool_and(manufacturer is not distinct from memory_size), true) as e_46, coalesce(bool_and(manufacturer is not distinct from ext_memory_size), true) as e_47, coalesce(bool_and(manufacturer is not distinct from business_unit), true) as e_48, coalesce(bool_and(manufacturer is not distinct from source_channel), true) as e_49, coalesce(bool_and(manufacturer is not distinct from gp), true) as e_50, coalesce(bool_and(brand is not distinct from model_family), true) as e_51, coalesce(bool_and(brand is not distinct from ext_model_family), true) as e_52, coalesce(bool_and(brand is not distinct from line), true) as e_53, coalesce(bool_and(brand is not distinct from technology), true) as e_54, coalesce(bool_and(brand is not distinct from platforms), true) as e_55, coalesce(bool_and(brand is not distinct from functional_status), true) as e_56, coalesce(bool_and(brand is not distinct from condition), true) as e_57, coalesce(bool_and(brand is not distinct from ext_grade), true) as e_58, coalesce(bool_and(brand is not distinct from color), true) as e_59, coalesce(bool_and(brand is not distinct from ext_color), true) as e_60, coalesce(bool_and(brand is not distinct from memory_size), true) as e_61, coalesce(bool_and(brand is not distinct from ext_memory_size), true) as e_62, coalesce(bool_and(brand is not distinct from business_unit), true) as e_63, coalesce(bool_and(brand is not distinct from source_channel), true) as e_64, coalesce(bool_and(brand is not distinct from gp), true) as e_65, coalesce(bool_and(model_family is not distinct from ext_model_family), true) as e_66, coalesce(bool_and(model_family is not distinct from line), true) as e_67, coalesce(bool_and(model_family is not distinct from technology), true) as e_68, coalesce(bool_and(model_family is not distinct from platforms), true) as e_69, coalesce(bool_and(model_family is not distinct from functional_status), true) as e_70, coalesce(bool_and(model_family is not distinct from condition), true) as e_71, coalesce(bool_and(model_family is not distinct from ext_grade), true) as e_72, coalesce(bool_and(model_family is not distinct from color), true) as e_73, coalesce(bool_and(model_family is not distinct from ext_color), true) as e_74, coalesce(bool_and(model_family is not distinct from memory_size), true) as e_75, coalesce(bool_and(model_family is not distinct from ext_memory_size), true) as e_76, coalesce(bool_and(model_family is not distinct from business_unit), true) as e_77, coalesce(bool_and(model_family is not distinct from source_channel), true) as e_78, coalesce(bool_and(model_family is not distinct from gp), true) as e_79, coalesce(bool_and(ext_model_family is not distinct from line), true) as e_80, coalesce(bool_and(ext_model_family is not distinct from technology), true) as e_81, coalesce(bool_and(ext_model_family is not distinct from platforms), true) as e_82, coalesce(bool_and(ext_model_family is not distinct from functional_status), true) as e_83, coalesce(bool_and(ext_model_family is not distinct from condition), true) as e_84, coalesce(bool_and(ext_model_family is not distinct from ext_grade), true) as e_85, coalesce(bool_and(ext_model_family is not distinct from color), true) as e_86, coalesce(bool_and(ext_model_family is not distinct from ext_color), true) as e_87, coalesce(bool_and(ext_model_family is not distinct from memory_size), true) as e_88, coalesce(bool_and(ext_model_family is not distinct from ext_memory_size), true) as e_89, coalesce(bool_and(ext_model_family is not distinct from business_unit), true) as e_90, coalesce(bool_and(ext_model_family is not distinct from source_channel), true) as e_91, coalesce(bool_and(ext_model_family is not distinct from gp), true) as e_92, coalesce(bool_and(line is not distinct from technology), true) as e_93, coalesce(bool_and(line is not distinct from platforms), true) as e_94, coalesce(bool_and(line is not distinct from functional_status), true) as e_95, coalesce(bool_and(line is not distinct from condition), true) as e_96, coalesce(bool_and(line is not distinct from ext_grade), true) as e_97, coalesce(bool_and(line is not distinct from color), true) as e_98, coalesce(bool_and(line is not distinct from ext_color), true) as e_99, coalesce(bool_and(line is not distinct from memory_size), true) as e_100, coalesce(bool_and(line is not distinct from ext_memory_size), true) as e_101, coalesce(bool_and(line is not distinct from business_unit), true) as e_102, coalesce(bool_and(line is not distinct from source_channel), true) as e_103, coalesce(bool_and(line is not distinct from gp), true) as e_104, coalesce(bool_and(technology is not distinct from platforms), true) as e_105, coalesce(bool_and(technology is not distinct from functional_status), true) as e_106, coalesce(bool_and(technology is not distinct from condition), true) as e_107, coalesce(bool_and(technology is not distinct from ext_grade), true) as e_108, coalesce(bool_and(technology is not distinct from color), true) as e_109, coalesce(bool_and(technology is not distinct from ext_color), true) as e_110, coalesce(bool_and(technology is not distinct from memory_size), true) as e_111, coalesce(bool_and(technology is not distinct from ext_memory_size), true) as e_112, coalesce(bool_and(technology is not distinct from business_unit), true) as e_113, coalesce(bool_and(technology is not distinct from source_channel), true) as e_114, coalesce(bool_and(technology is not distinct from gp), true) as e_115, coalesce(bool_and(platforms is not distinct from functional_status), true) as e_116, coalesce(bool_and(platforms is not distinct from condition), true) as e_117, coalesce(bool_and(platforms is not distinct from ext_grade), true) as e_118, coalesce(bool_and(platforms is not distinct from color), true) as e_119, coalesce(bool_and(platforms is not distinct from ext_color), true) as e_120, coalesce(bool_and(platforms is not distinct from memory_size), true) as e_121, coalesce(bool_and(platforms is not distinct from ext_memory_size), true) as e_122, coalesce(bool_and(platforms is not distinct from business_unit), true) as e_123, coalesce(bool_and(platforms is not distinct from source_channel), true) as e_124, coalesce(bool_and(platforms is not distinct from gp), true) as e_125, coalesce(bool_and(functional_status is not distinct from condition), true) as e_126, coalesce(bool_and(functional_status is not distinct from ext_grade), true) as e_127, coalesce(bool_and(functional_status is not distinct from color), true) as e_128, coalesce(bool_and(functional_status is not distinct from ext_color), true) as e_129, coalesce(bool_and(functional_status is not distinct from memory_size), true) as e_130, coalesce(bool_and(functional_status is not distinct from ext_memory_size), true) as e_131, coalesce(bool_and(functional_status is not distinct from business_unit), true) as e_132, coalesce(bool_and(functional_status is not distinct from source_channel), true) as e_133, coalesce(bool_and(functional_status is not distinct from gp), true) as e_134, coalesce(bool_and(condition is not distinct from ext_grade), true) as e_135, coalesce(bool_and(condition is not distinct from color), true) as e_136, coalesce(bool_and(condition is not distinct from ext_color), true) as e_137, coalesce(bool_and(condition is not distinct from memory_size), true) as e_138, coalesce(bool_and(condition is not distinct from ext_memory_size), true) as e_139, coalesce(bool_and(condition is not distinct from business_unit), true) as e_140, coalesce(bool_and(condition is not distinct from source_channel), true) as e_141, coalesce(bool_and(condition is not distinct from gp), true) as e_142, coalesce(bool_and(ext_grade is not distinct from color), true) as e_143, coalesce(bool_and(ext_grade is not distinct from ext_color), true) as e_144, coalesce(bool_and(ext_grade is not distinct from memory_size), true) as e_145, coalesce(bool_and(ext_grade is not distinct from ext_memory_size), true) as e_146, coalesce(bool_and(ext_grade is not distinct from business_unit), true) as e_147, coalesce(bool_and(ext_grade is not distinct from source_channel), true) as e_148, coalesce(bool_and(ext_grade is not distinct from gp), true) as e_149, coalesce(bool_and(color is not distinct from ext_color), true) as e_150, coalesce(bool_and(color is not distinct from memory_size), true) as e_151, coalesce(bool_and(color is not distinct from ext_memory_size), true) as e_152, coalesce(bool_and(color is not distinct from business_unit), true) as e_153, coalesce(bool_and(color is not distinct from source_channel), true) as e_154, coalesce(bool_and(color is not distinct from gp), true) as e_155, coalesce(bool_and(ext_color is not distinct from memory_size), true) as e_156, coalesce(bool_and(ext_color is not distinct from ext_memory_size), true) as e_157, coalesce(bool_and(ext_color is not distinct from business_unit), true) as e_158, coalesce(bool_and(ext_color is not distinct from source_channel), true) as e_159, coalesce(bool_and(ext_color is not distinct from gp), true) as e_160, coalesce(bool_and(memory_size is not distinct from ext_memory_size), true) as e_161, coalesce(bool_and(memory_size is not distinct from business_unit), true) as e_162, coalesce(bool_and(memory_size is not distinct from source_channel), true) as e_163, coalesce(bool_and(memory_size is not distinct from gp), true) as e_164, coalesce(bool_and(ext_memory_size is not distinct from business_unit), true) as e_165, coalesce(bool_and(ext_memory_size is not distinct from source_channel), true) as e_166, coalesce(bool_and(ext_memory_size is not distinct from gp), true) as e_167, coalesce(bool_and(business_unit is not distinct from source_channel), true) as e_168, coalesce(bool_and(business_unit is not distinct from gp), true) as e_169, coalesce(bool_and(source_channel is not distinct from gp), true) as e_170
  from product_master
),
t as (
  select 'sku' as column_a, 'inventory_id' as column_b, e_0 as eq from e
  union all select 'sku' as column_a, 'manufacturer' as column_b, e_1 as eq from e
  union all select 'sku' as column_a, 'brand' as column_b, e_2 as eq from e
  union all select 'sku' as column_a, 'model_family' as column_b, e_3 as eq from e
  union all select 'sku' as column_a, 'ext_model_family' as column_b, e_4 as eq from e
  union all select 'sku' as column_a, 'line' as column_b, e_5 as eq from e
  union all select 'sku' as column_a, 'technology' as column_b, e_6 as eq from e
  union all select 'sku' as column_a, 'platforms' as column_b, e_7 as eq from e
  union all select 'sku' as column_a, 'functional_status' as column_b, e_8 as eq from e
  union all select 'sku' as column_a, 'condition' as column_b, e_9 as eq from e
  union all select 'sku' as column_a, 'ext_grade' as column_b, e_10 as eq from e
  union all select 'sku' as column_a, 'color' as column_b, e_11 as eq from e
  union all select 'sku' as column_a, 'ext_color' as column_b, e_12 as eq from e
  union all select 'sku' as column_a, 'memory_size' as column_b, e_13 as eq from e
  union all select 'sku' as column_a, 'ext_memory_size' as column_b, e_14 as eq from e
  union all select 'sku' as column_a, 'business_unit' as column_b, e_15 as eq from e
  union all select 'sku' as column_a, 'source_channel' as column_b, e_16 as eq from e
  union all select 'sku' as column_a, 'gp' as column_b, e_17 as eq from e
  union all select 'inventory_id' as column_a, 'manufacturer' as column_b, e_18 as eq from e
  union all select 'inventory_id' as column_a, 'brand' as column_b, e_19 as eq from e
  union all select 'inventory_id' as column_a, 'model_family' as column_b, e_20 as eq from e
  union all select 'inventory_id' as column_a, 'ext_model_family' as column_b, e_21 as eq from e
  union all select 'inventory_id' as column_a, 'line' as column_b, e_22 as eq from e
  union all select 'inventory_id' as column_a, 'technology' as column_b, e_23 as eq from e
  union all select 'inventory_id' as column_a, 'platforms' as column_b, e_24 as eq from e
  union all select 'inventory_id' as column_a, 'functional_status' as column_b, e_25 as eq from e
  union all select 'inventory_id' as column_a, 'condition' as column_b, e_26 as eq from e
  union all select 'inventory_id' as column_a, 'ext_grade' as column_b, e_27 as eq from e
  union all select 'inventory_id' as column_a, 'color' as column_b, e_28 as eq from e
  union all select 'inventory_id' as column_a, 'ext_color' as column_b, e_29 as eq from e
  union all select 'inventory_id' as column_a, 'memory_size' as column_b, e_30 as eq from e
  union all select 'inventory_id' as column_a, 'ext_memory_size' as column_b, e_31 as eq from e
  union all select 'inventory_id' as column_a, 'business_unit' as column_b, e_32 as eq from e
  union all select 'inventory_id' as column_a, 'source_channel' as column_b, e_33 as eq from e
  union all select 'inventory_id' as column_a, 'gp' as column_b, e_34 as eq from e
  union all select 'manufacturer' as column_a, 'brand' as column_b, e_35 as eq from e
  union all select 'manufacturer' as column_a, 'model_family' as column_b, e_36 as eq from e
  union all select 'manufacturer' as column_a, 'ext_model_family' as column_b, e_37 as eq from e
  union all select 'manufacturer' as column_a, 'line' as column_b, e_38 as eq from e
  union all select 'manufacturer' as column_a, 'technology' as column_b, e_39 as eq from e
  union all select 'manufacturer' as column_a, 'platforms' as column_b, e_40 as eq from e
  union all select 'manufacturer' as column_a, 'functional_status' as column_b, e_41 as eq from e
  union all select 'manufacturer' as column_a, 'condition' as column_b, e_42 as eq from e
  union all select 'manufacturer' as column_a, 'ext_grade' as column_b, e_43 as eq from e
  union all select 'manufacturer' as column_a, 'color' as column_b, e_44 as eq from e
  union all select 'manufacturer' as column_a, 'ext_color' as column_b, e_45 as eq from e
  union all select 'manufacturer' as column_a, 'memory_size' as column_b, e_46 as eq from e
  union all select 'manufacturer' as column_a, 'ext_memory_size' as column_b, e_47 as eq from e
  union all select 'manufacturer' as column_a, 'business_unit' as column_b, e_48 as eq from e
  union all select 'manufacturer' as column_a, 'source_channel' as column_b, e_49 as eq from e
  union all select 'manufacturer' as column_a, 'gp' as column_b, e_50 as eq from e
  union all select 'brand' as column_a, 'model_family' as column_b, e_51 as eq from e
  union all select 'brand' as column_a, 'ext_model_family' as column_b, e_52 as eq from e
  union all select 'brand' as column_a, 'line' as column_b, e_53 as eq from e
  union all select 'brand' as column_a, 'technology' as column_b, e_54 as eq from e
  union all select 'brand' as column_a, 'platforms' as column_b, e_55 as eq from e
  union all select 'brand' as column_a, 'functional_status' as column_b, e_56 as eq from e
  union all select 'brand' as column_a, 'condition' as column_b, e_57 as eq from e
  union all select 'brand' as column_a, 'ext_grade' as column_b, e_58 as eq from e
  union all select 'brand' as column_a, 'color' as column_b, e_59 as eq from e
  union all select 'brand' as column_a, 'ext_color' as column_b, e_60 as eq from e
  union all select 'brand' as column_a, 'memory_size' as column_b, e_61 as eq from e
  union all select 'brand' as column_a, 'ext_memory_size' as column_b, e_62 as eq from e
  union all select 'brand' as column_a, 'business_unit' as column_b, e_63 as eq from e
  union all select 'brand' as column_a, 'source_channel' as column_b, e_64 as eq from e
  union all select 'brand' as column_a, 'gp' as column_b, e_65 as eq from e
  union all select 'model_family' as column_a, 'ext_model_family' as column_b, e_66 as eq from e
  union all select 'model_family' as column_a, 'line' as column_b, e_67 as eq from e
  union all select 'model_family' as column_a, 'technology' as column_b, e_68 as eq from e
  union all select 'model_family' as column_a, 'platforms' as column_b, e_69 as eq from e
  union all select 'model_family' as column_a, 'functional_status' as column_b, e_70 as eq from e
  union all select 'model_family' as column_a, 'condition' as column_b, e_71 as eq from e
  union all select 'model_family' as column_a, 'ext_grade' as column_b, e_72 as eq from e
  union all select 'model_family' as column_a, 'color' as column_b, e_73 as eq from e
  union all select 'model_family' as column_a, 'ext_color' as column_b, e_74 as eq from e
  union all select 'model_family' as column_a, 'memory_size' as column_b, e_75 as eq from e
  union all select 'model_family' as column_a, 'ext_memory_size' as column_b, e_76 as eq from e
  union all select 'model_family' as column_a, 'business_unit' as column_b, e_77 as eq from e
  union all select 'model_family' as column_a, 'source_channel' as column_b, e_78 as eq from e
  union all select 'model_family' as column_a, 'gp' as column_b, e_79 as eq from e
  union all select 'ext_model_family' as column_a, 'line' as column_b, e_80 as eq from e
  union all select 'ext_model_family' as column_a, 'technology' as column_b, e_81 as eq from e
  union all select 'ext_model_family' as column_a, 'platforms' as column_b, e_82 as eq from e
  union all select 'ext_model_family' as column_a, 'functional_status' as column_b, e_83 as eq from e
  union all select 'ext_model_family' as column_a, 'condition' as column_b, e_84 as eq from e
  union all select 'ext_model_family' as column_a, 'ext_grade' as column_b, e_85 as eq from e
  union all select 'ext_model_family' as column_a, 'color' as column_b, e_86 as eq from e
  union all select 'ext_model_family' as column_a, 'ext_color' as column_b, e_87 as eq from e
  union all select 'ext_model_family' as column_a, 'memory_size' as column_b, e_88 as eq from e
  union all select 'ext_model_family' as column_a, 'ext_memory_size' as column_b, e_89 as eq from e
  union all select 'ext_model_family' as column_a, 'business_unit' as column_b, e_90 as eq from e
  union all select 'ext_model_family' as column_a, 'source_channel' as column_b, e_91 as eq from e
  union all select 'ext_model_family' as column_a, 'gp' as column_b, e_92 as eq from e
  union all select 'line' as column_a, 'technology' as column_b, e_93 as eq from e
  union all select 'line' as column_a, 'platforms' as column_b, e_94 as eq from e
  union all select 'line' as column_a, 'functional_status' as column_b, e_95 as eq from e
  union all select 'line' as column_a, 'condition' as column_b, e_96 as eq from e
  union all select 'line' as column_a, 'ext_grade' as column_b, e_97 as eq from e
  union all select 'line' as column_a, 'color' as column_b, e_98 as eq from e
  union all select 'line' as column_a, 'ext_color' as column_b, e_99 as eq from e
  union all select 'line' as column_a, 'memory_size' as column_b, e_100 as eq from e
  union all select 'line' as column_a, 'ext_memory_size' as column_b, e_101 as eq from e
  union all select 'line' as column_a, 'business_unit' as column_b, e_102 as eq from e
  union all select 'line' as column_a, 'source_channel' as column_b, e_103 as eq from e
  union all select 'line' as column_a, 'gp' as column_b, e_104 as eq from e
  union all select 'technology' as column_a, 'platforms' as column_b, e_105 as eq from e
  union all select 'technology' as column_a, 'functional_status' as column_b, e_106 as eq from e
  union all select 'technology' as column_a, 'condition' as column_b, e_107 as eq from e
  union all select 'technology' as column_a, 'ext_grade' as column_b, e_108 as eq from e
  union all select 'technology' as column_a, 'color' as column_b, e_109 as eq from e
  union all select 'technology' as column_a, 'ext_color' as column_b, e_110 as eq from e
  union all select 'technology' as column_a, 'memory_size' as column_b, e_111 as eq from e
  union all select 'technology' as column_a, 'ext_memory_size' as column_b, e_112 as eq from e
  union all select 'technology' as column_a, 'business_unit' as column_b, e_113 as eq from e
  union all select 'technology' as column_a, 'source_channel' as column_b, e_114 as eq from e
  union all select 'technology' as column_a, 'gp' as column_b, e_115 as eq from e
  union all select 'platforms' as column_a, 'functional_status' as column_b, e_116 as eq from e
  union all select 'platforms' as column_a, 'condition' as column_b, e_117 as eq from e
  union all select 'platforms' as column_a, 'ext_grade' as column_b, e_118 as eq from e
  union all select 'platforms' as column_a, 'color' as column_b, e_119 as eq from e
  union all select 'platforms' as column_a, 'ext_color' as column_b, e_120 as eq from e
  union all select 'platforms' as column_a, 'memory_size' as column_b, e_121 as eq from e
  union all select 'platforms' as column_a, 'ext_memory_size' as column_b, e_122 as eq from e
  union all select 'platforms' as column_a, 'business_unit' as column_b, e_123 as eq from e
  union all select 'platforms' as column_a, 'source_channel' as column_b, e_124 as eq from e
  union all select 'platforms' as column_a, 'gp' as column_b, e_125 as eq from e
  union all select 'functional_status' as column_a, 'condition' as column_b, e_126 as eq from e
  union all select 'functional_status' as column_a, 'ext_grade' as column_b, e_127 as eq from e
  union all select 'functional_status' as column_a, 'color' as column_b, e_128 as eq from e
  union all select 'functional_status' as column_a, 'ext_color' as column_b, e_129 as eq from e
  union all select 'functional_status' as column_a, 'memory_size' as column_b, e_130 as eq from e
  union all select 'functional_status' as column_a, 'ext_memory_size' as column_b, e_131 as eq from e
  union all select 'functional_status' as column_a, 'business_unit' as column_b, e_132 as eq from e
  union all select 'functional_status' as column_a, 'source_channel' as column_b, e_133 as eq from e
  union all select 'functional_status' as column_a, 'gp' as column_b, e_134 as eq from e
  union all select 'condition' as column_a, 'ext_grade' as column_b, e_135 as eq from e
  union all select 'condition' as column_a, 'color' as column_b, e_136 as eq from e
  union all select 'condition' as column_a, 'ext_color' as column_b, e_137 as eq from e
  union all select 'condition' as column_a, 'memory_size' as column_b, e_138 as eq from e
  union all select 'condition' as column_a, 'ext_memory_size' as column_b, e_139 as eq from e
  union all select 'condition' as column_a, 'business_unit' as column_b, e_140 as eq from e
  union all select 'condition' as column_a, 'source_channel' as column_b, e_141 as eq from e
  union all select 'condition' as column_a, 'gp' as column_b, e_142 as eq from e
  union all select 'ext_grade' as column_a, 'color' as column_b, e_143 as eq from e
  union all select 'ext_grade' as column_a, 'ext_color' as column_b, e_144 as eq from e
  union all select 'ext_grade' as column_a, 'memory_size' as column_b, e_145 as eq from e
  union all select 'ext_grade' as column_a, 'ext_memory_size' as column_b, e_146 as eq from e
  union all select 'ext_grade' as column_a, 'business_unit' as column_b, e_147 as eq from e
  union all select 'ext_grade' as column_a, 'source_channel' as column_b, e_148 as eq from e
  union all select 'ext_grade' as column_a, 'gp' as column_b, e_149 as eq from e
  union all select 'color' as column_a, 'ext_color' as column_b, e_150 as eq from e
  union all select 'color' as column_a, 'memory_size' as column_b, e_151 as eq from e
  union all select 'color' as column_a, 'ext_memory_size' as column_b, e_152 as eq from e
  union all select 'color' as column_a, 'business_unit' as column_b, e_153 as eq from e
  union all select 'color' as column_a, 'source_channel' as column_b, e_154 as eq from e
  union all select 'color' as column_a, 'gp' as column_b, e_155 as eq from e
  union all select 'ext_color' as column_a, 'memory_size' as column_b, e_156 as eq from e
  union all select 'ext_color' as column_a, 'ext_memory_size' as column_b, e_157 as eq from e
  union all select 'ext_color' as column_a, 'business_unit' as column_b, e_158 as eq from e
  union all select 'ext_color' as column_a, 'source_channel' as column_b, e_159 as eq from e
  union all select 'ext_color' as column_a, 'gp' as column_b, e_160 as eq from e
  union all select 'memory_size' as column_a, 'ext_memory_size' as column_b, e_161 as eq from e
  union all select 'memory_size' as column_a, 'business_unit' as column_b, e_162 as eq from e
  union all select 'memory_size' as column_a, 'source_channel' as column_b, e_163 as eq from e
  union all select 'memory_size' as column_a, 'gp' as column_b, e_164 as eq from e
  union all select 'ext_memory_size' as column_a, 'business_unit' as column_b, e_165 as eq from e
  union all select 'ext_memory_size' as column_a, 'source_channel' as column_b, e_166 as eq from e
  union all select 'ext_memory_size' as column_a, 'gp' as column_b, e_167 as eq from e
  union all select 'business_unit' as column_a, 'source_channel' as column_b, e_168 as eq from e
  union all select 'business_unit' as column_a, 'gp' as column_b, e_169 as eq from e
  union all select 'source_channel' as column_a, 'gp' as column_b, e_170 as eq from e
)
select column_a, column_b from t where eq
