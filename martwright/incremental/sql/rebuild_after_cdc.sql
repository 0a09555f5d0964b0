SELECT 1::BIGINT AS build_no, * FROM build_on_may_16
UNION ALL SELECT 2, * FROM changed_build
